SELECT f.account_id, f.endpoint, f.run_date, CAST(coalesce(c.n, 0) AS INTEGER) AS break_seq,
  CASE WHEN EXISTS (SELECT 1 FROM sr s WHERE s.account_id = f.account_id AND s.endpoint = f.endpoint
                    AND s.run_date = f.run_date AND s.seq = coalesce(c.n, 0) AND NOT s.ok) THEN 'failed' ELSE 'missing' END
    AS cause,
  coalesce(c.n, 0) AS counted,
  (SELECT count(DISTINCT s.seq) FROM sr s WHERE s.account_id = f.account_id AND s.endpoint = f.endpoint
     AND s.run_date = f.run_date AND s.seq > coalesce(c.n, 0)) AS ignored
FROM (SELECT DISTINCT account_id, endpoint, run_date FROM sr WHERE endpoint IN ('mappings', 'offers')) f
LEFT JOIN (
  SELECT account_id, endpoint, run_date, count(*) AS n, arg_max(next_page_token IS NOT NULL, seq) AS last_has_token
  FROM paged WHERE rn = seq AND all_ok AND prev_tokens GROUP BY ALL
) c USING (account_id, endpoint, run_date)
WHERE c.n IS NULL OR c.last_has_token
