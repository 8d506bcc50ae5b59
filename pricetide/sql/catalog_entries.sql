SELECT account_id, run_date, seq, pos, product_id, offer_id FROM entries
