SELECT p.account_id, p.run_date, p.product_id, p.offers, p.price AS last_price
FROM prices p ANTI JOIN catalog c USING (account_id, run_date, product_id)
