SELECT account_id, run_date, product_id, offer_id, sales_percent, fbo_fulfillment_amount, equering_cost FROM tariffs
