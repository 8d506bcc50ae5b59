SELECT d.account_id, d.date, d.prev_date, d.products,
  (SELECT count(*) FROM history h WHERE h.account_id = d.account_id AND h.date = d.date
     AND NOT EXISTS (SELECT 1 FROM history p WHERE p.account_id = h.account_id AND p.date = d.prev_date
                     AND p.product_id = h.product_id)) AS added,
  (SELECT count(*) FROM history p WHERE p.account_id = d.account_id AND p.date = d.prev_date
     AND NOT EXISTS (SELECT 1 FROM history h WHERE h.account_id = p.account_id AND h.date = d.date
                     AND h.product_id = p.product_id)) AS removed
FROM (
  SELECT account_id, date, products, lag(date) OVER (PARTITION BY account_id ORDER BY date) AS prev_date
  FROM (SELECT account_id, date, count(*) AS products FROM history GROUP BY account_id, date)
) d WHERE d.prev_date IS NOT NULL
