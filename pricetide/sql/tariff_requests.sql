SELECT account_id, idx // 500 AS chunk, count(*) AS "rows",
       CAST(json_object('shopSkus', list(offer_id ORDER BY idx)) AS VARCHAR) AS body
FROM chunk_base WHERE NOT withheld GROUP BY account_id, idx // 500
