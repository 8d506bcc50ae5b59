SELECT account_id, run_date, reason, seq, pos FROM rejected
