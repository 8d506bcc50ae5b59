SELECT account_id, run_date, seq, pos, sub_pos, product_id, recommended_price FROM buybox_items
