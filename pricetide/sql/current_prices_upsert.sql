SELECT account_id, product_id, offer_id, price, old_price, vat, recommended_price, sales_percent,
       fbo_fulfillment_amount, equering_cost, api_id, date AS last_seen
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, product_id ORDER BY date DESC) AS rk FROM history)
WHERE rk = 1
