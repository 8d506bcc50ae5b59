SELECT endpoint, run_date, sum(copies) AS landed, count(*) AS "distinct",
       count(*) FILTER (WHERE cause = 'ok') AS ok, count(*) FILTER (WHERE cause = 'transport') AS transport,
       count(*) FILTER (WHERE cause = 'http_error') AS http_error, count(*) FILTER (WHERE cause = 'bad_body') AS bad_body,
       count(*) FILTER (WHERE cause = 'error_status') AS error_status, count(*) FILTER (WHERE late) AS late
FROM (
  SELECT account_id, endpoint, run_date, seq, count(*) AS copies, any_value(cause) AS cause,
         bool_or(landed_at >= timezone('Europe/Moscow', CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP))) AS late
  FROM resp_rows GROUP BY account_id, endpoint, run_date, seq
) GROUP BY endpoint, run_date
