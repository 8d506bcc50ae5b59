SELECT account_id, date, count(*) AS compared, count(*) FILTER (WHERE price > recommended_price) AS above,
       count(*) FILTER (WHERE price = recommended_price) AS equal, count(*) FILTER (WHERE price < recommended_price) AS below,
       avg(CASE WHEN recommended_price <> 0 THEN (price - recommended_price) / recommended_price * 100 END) AS mean_gap_pct
FROM history WHERE price IS NOT NULL AND recommended_price IS NOT NULL GROUP BY account_id, date
