, steps AS (
  SELECT account_id, date, row_number() OVER (PARTITION BY account_id ORDER BY date) AS step,
         max(date) OVER (PARTITION BY account_id) AS newest
  FROM (SELECT DISTINCT account_id, date FROM history)
),
islands AS (
  SELECT h.* EXCLUDE (shop_id), newest, step - row_number() OVER (
    PARTITION BY account_id, product_id, offer_id, price, old_price, vat, recommended_price, sales_percent,
                 fbo_fulfillment_amount, equering_cost, api_id ORDER BY step) AS island
  FROM history h JOIN steps USING (account_id, date)
)
SELECT account_id, product_id, offer_id, price, old_price, vat, recommended_price, sales_percent, fbo_fulfillment_amount,
       equering_cost, api_id, min(date) AS valid_from, max(date) AS valid_to, count(*) AS snapshots,
       max(date) = any_value(newest) AS is_current
FROM islands
GROUP BY account_id, product_id, offer_id, price, old_price, vat, recommended_price, sales_percent, fbo_fulfillment_amount,
         equering_cost, api_id, island
