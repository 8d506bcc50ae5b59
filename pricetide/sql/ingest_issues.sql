SELECT * FROM issues_all WHERE run_date = DATE '2026-11-25'
