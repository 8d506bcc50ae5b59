SELECT c.account_id, c.run_date, c.product_id, c.offer_id AS kept_offer_id, c.entries - 1 AS dropped,
       (SELECT count(DISTINCT e.offer_id) FROM entries e WHERE e.account_id = c.account_id AND e.run_date = c.run_date
          AND e.product_id = c.product_id) AS distinct_offers
FROM catalog c WHERE c.entries >= 2
