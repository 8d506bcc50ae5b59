SELECT account_id, run_date, seq, pos, sub_pos, product_id, offer_id, type, percent, amount FROM tariff_typed
