SELECT account_id, endpoint, run_date, seq FROM counted
