SELECT account_id, run_date, seq, pos, product_id, valid, price, old_price, vat_code, vat_rate FROM offers_rated
