SELECT a.account_currency_id AS base_currency_id, a.order_currency_id AS quote_currency_id,
    count(*) AS candidate_count, count(DISTINCT a.order_id) AS buy_orders, count(DISTINCT b.order_id) AS sell_orders,
    max(a.price_rate) AS buy_price, min(b.price_rate) AS sell_price
FROM resting a JOIN resting b USING (order_amt)
WHERE a.is_buy AND b.order_type_code = 'SELL' AND a.price_rate >= b.price_rate
    AND a.account_currency_id = b.order_currency_id AND b.account_currency_id = a.order_currency_id
GROUP BY ALL
