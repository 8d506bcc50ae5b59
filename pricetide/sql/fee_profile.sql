SELECT account_id, date, avg(sales_percent) AS avg_sales_percent, avg(fbo_fulfillment_amount) AS avg_fulfillment,
       avg(equering_cost) AS avg_equering,
       count(*) FILTER (WHERE price IS NOT NULL AND sales_percent IS NOT NULL) AS priced_with_fee
FROM history GROUP BY account_id, date
