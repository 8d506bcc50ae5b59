SELECT account_id, endpoint, run_date, seq, timezone('UTC', fetched_at) AS fetched_at,
       timezone('UTC', landed_at) AS landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lateness_s
FROM sr
WHERE landed_at >= timezone('Europe/Moscow', CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP))
