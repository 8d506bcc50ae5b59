SELECT account_id, product_id, offer_id, idx, idx // 1000 AS chunk FROM chunk_base
