SELECT account_id, endpoint, seq, http_status, body, run_date, timezone('UTC', fetched_at) AS fetched_at,
       timezone('UTC', landed_at) AS landed_at
FROM sr
