SELECT account_id, run_date, product_id, recommended_price FROM buybox
