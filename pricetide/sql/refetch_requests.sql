, runs AS (
  SELECT c.account_id, c.campaign_id, d.run_date FROM chosen c, run_dates d
  WHERE NOT EXISTS (SELECT 1 FROM rejected r WHERE r.account_id = c.account_id AND r.run_date = d.run_date)
),
last_counted AS (
  SELECT c.account_id, c.endpoint, c.run_date, arg_max(coalesce(s.next_page_token, ''), c.seq) AS token,
         arg_max(s.next_page_token IS NULL, c.seq) AS whole
  FROM counted c JOIN sr s USING (account_id, endpoint, run_date, seq) GROUP BY ALL
),
page_requests AS (
  SELECT r.account_id, r.run_date, e.endpoint, CAST(0 AS BIGINT) AS part, r.campaign_id,
         coalesce(l.token, '') AS page_token, CAST(NULL AS VARCHAR) AS body
  FROM runs r CROSS JOIN (VALUES ('mappings'), ('offers')) e(endpoint)
  LEFT JOIN last_counted l ON l.account_id = r.account_id AND l.run_date = r.run_date AND l.endpoint = e.endpoint
  WHERE NOT coalesce(l.whole, false)
),
answered AS (
  SELECT account_id, run_date, 'suggestions' AS endpoint, TRY_CAST(json_extract(o, '$.marketSku') AS BIGINT) AS product_id
  FROM sugg_offers
  UNION
  SELECT account_id, run_date, 'tariffs', TRY_CAST(json_extract(o, '$.marketSku') AS BIGINT) FROM tariff_skus
),
unanswered AS (
  SELECT c.*, r.campaign_id, e.endpoint,
         (row_number() OVER (PARTITION BY c.account_id, c.run_date, e.endpoint ORDER BY first_seq, first_pos) - 1) // e.size AS part
  FROM catalog c JOIN runs r USING (account_id, run_date) CROSS JOIN (VALUES ('suggestions', 1000), ('tariffs', 500)) e(endpoint, size)
  WHERE NOT EXISTS (SELECT 1 FROM answered a WHERE a.account_id = c.account_id AND a.run_date = c.run_date
                    AND a.endpoint = e.endpoint AND a.product_id = c.product_id)
    AND NOT coalesce((SELECT bool_and(s.ok) FROM sr s WHERE s.account_id = c.account_id AND s.run_date = c.run_date
                      AND s.endpoint = e.endpoint), false)
)
SELECT * FROM page_requests
UNION ALL
SELECT account_id, run_date, endpoint, CAST(part AS BIGINT), campaign_id, NULL,
       CASE endpoint WHEN 'suggestions'
            THEN to_json({'offers': list({'marketSku': product_id} ORDER BY first_seq, first_pos)})
            ELSE to_json({'shopSkus': list(offer_id ORDER BY first_seq, first_pos)}) END
FROM unanswered GROUP BY account_id, run_date, endpoint, part, campaign_id
