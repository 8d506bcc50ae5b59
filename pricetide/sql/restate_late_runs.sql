, on_time AS (
  WITH responses AS (SELECT * FROM main.responses WHERE landed_at < run_date + INTERVAL 21 HOUR),
  {common}
  SELECT * FROM history
)
SELECT coalesce(n.account_id, o.account_id) AS account_id, coalesce(n.date, o.date) AS date,
       coalesce(n.product_id, o.product_id) AS product_id,
       CASE WHEN o.account_id IS NULL THEN 'added' WHEN n.account_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.offer_id, n.price, n.old_price, n.vat, n.recommended_price, n.sales_percent, n.fbo_fulfillment_amount,
       n.equering_cost, coalesce(n.api_id, o.api_id) AS api_id
FROM history n FULL JOIN on_time o ON n.account_id = o.account_id AND n.date = o.date AND n.product_id = o.product_id
WHERE o.account_id IS NULL OR n.account_id IS NULL
   OR (n.offer_id, n.price, n.old_price, n.vat, n.recommended_price, n.sales_percent, n.fbo_fulfillment_amount,
       n.equering_cost)
      IS DISTINCT FROM (o.offer_id, o.price, o.old_price, o.vat, o.recommended_price, o.sales_percent,
                        o.fbo_fulfillment_amount, o.equering_cost)
