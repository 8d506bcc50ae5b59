SELECT account_id, product_id, date, prev_date, price, prev_price, old_price, prev_old_price, vat, prev_vat FROM (
  SELECT *, lag(date) OVER w AS prev_date, lag(price) OVER w AS prev_price, lag(old_price) OVER w AS prev_old_price,
         lag(vat) OVER w AS prev_vat
  FROM history WINDOW w AS (PARTITION BY account_id, product_id ORDER BY date)
) WHERE prev_date IS NOT NULL AND (price IS DISTINCT FROM prev_price OR old_price IS DISTINCT FROM prev_old_price
                                   OR vat IS DISTINCT FROM prev_vat)
