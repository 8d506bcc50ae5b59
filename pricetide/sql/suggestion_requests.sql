SELECT account_id, idx // 1000 AS chunk, count(*) AS products,
       CAST(json_object('offers', list(json_object('marketSku', product_id) ORDER BY idx)) AS VARCHAR) AS body
FROM chunk_base WHERE NOT withheld GROUP BY account_id, idx // 1000
