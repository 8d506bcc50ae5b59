SELECT account_id, run_date, product_id, price, old_price, vat, offers FROM prices
