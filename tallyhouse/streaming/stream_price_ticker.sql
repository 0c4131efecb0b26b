SELECT base.currency_cd AS base_cd, quote.currency_cd AS quote_cd, count(*) AS quote_count,
    last(price_rate ORDER BY order_dttm, feed_id) AS last_price, max(order_dttm) AS last_dttm,
    list_avg(list(price_rate::DOUBLE ORDER BY order_dttm DESC, feed_id DESC)[:3]) AS moving_avg
FROM valid_orders JOIN accounts a USING (account_id)
JOIN currencies base ON base.currency_id = a.currency_id JOIN currencies quote ON quote.currency_id = order_currency_id
WHERE order_type_code = 'BUY' GROUP BY 1, 2
