SELECT t.transaction_id, t.transaction_dttm::DATE AS trade_date, a.account_cd AS base_cd, a.order_cd AS quote_cd,
    a.order_amt, a.price_rate AS buy_price, b.price_rate AS sell_price, a.client_id AS buyer_id, b.client_id AS seller_id,
    (SELECT country_cd FROM traders WHERE client_id = a.client_id) AS buyer_country,
    (SELECT country_cd FROM traders WHERE client_id = b.client_id) AS seller_country,
    a.status_nm AS buyer_tier, b.status_nm AS seller_tier
FROM trades t
LEFT JOIN tiered_sides a ON a.transaction_id = t.transaction_id AND a.side = 'buy'
LEFT JOIN tiered_sides b ON b.transaction_id = t.transaction_id AND b.side = 'sell'
