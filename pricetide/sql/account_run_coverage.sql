SELECT account_id, date, count(*) AS products, count(price) AS with_price, count(old_price) AS with_old_price,
       count(vat) AS with_vat, count(recommended_price) AS with_buybox, count(sales_percent) AS with_sales_percent,
       count(fbo_fulfillment_amount) AS with_fulfillment, count(equering_cost) AS with_equering
FROM history GROUP BY account_id, date
