SELECT *, CASE WHEN price > 5 * peer_median THEN 'high' ELSE 'low' END AS direction FROM (
  SELECT h.account_id, h.date, h.product_id, h.offer_id, h.price, count(*) AS peers, median(p.price) AS peer_median
  FROM history h JOIN history p ON p.product_id = h.product_id AND p.date = h.date AND p.account_id <> h.account_id
  WHERE h.product_id <> 0 AND h.price IS NOT NULL AND p.price IS NOT NULL GROUP BY ALL
) WHERE peers >= 3 AND (price > 5 * peer_median OR price * 5 < peer_median)
