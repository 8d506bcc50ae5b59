SELECT endpoint, date_trunc('hour', timezone('UTC', landed_at)) AS window_start, count(*) AS landed,
       count(*) FILTER (WHERE cause <> 'ok') AS failed,
       count(*) - count(DISTINCT (account_id, run_date, seq)) AS repeats
FROM resp_rows GROUP BY endpoint, date_trunc('hour', timezone('UTC', landed_at))
