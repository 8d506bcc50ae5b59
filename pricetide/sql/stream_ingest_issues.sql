SELECT * FROM issues_all
