SELECT product_id, date, count(DISTINCT account_id) AS sellers, count(price) AS priced, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price
FROM history WHERE product_id <> 0 GROUP BY product_id, date HAVING count(DISTINCT account_id) >= 2
