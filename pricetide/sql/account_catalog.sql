SELECT account_id, run_date, product_id, offer_id, first_seq, first_pos, entries FROM catalog
