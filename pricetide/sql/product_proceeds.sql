SELECT account_id, date, product_id, price, recommended_price,
       price * (sales_percent + equering_cost) / 100 + fbo_fulfillment_amount AS fees,
       price - (price * (sales_percent + equering_cost) / 100 + fbo_fulfillment_amount) AS proceeds,
       recommended_price - (recommended_price * (sales_percent + equering_cost) / 100 + fbo_fulfillment_amount) AS buybox_proceeds
FROM history WHERE price IS NOT NULL
