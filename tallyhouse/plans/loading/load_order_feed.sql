SELECT feed_id, NULL::VARCHAR AS reason,
    (SELECT coalesce(max(order_id), 0) FROM spot_orders) + row_number() OVER (ORDER BY feed_id) AS order_id,
    valid_orders.* EXCLUDE (feed_id)
FROM valid_orders
UNION ALL BY NAME
SELECT DISTINCT feed_id, CASE
    WHEN order_type_code IS NULL OR order_amt IS NULL OR price_rate IS NULL OR order_dttm IS NULL THEN 'missing'
    WHEN n.amount IS NULL OR p.amount IS NULL OR t.parsed IS NULL
        OR (expiration_dttm IS NOT NULL AND e.parsed IS NULL) THEN 'unreadable'
    WHEN order_type_code NOT IN ('BUY', 'SELL') OR n.amount <= 0 OR p.amount <= 0 THEN 'check'
    ELSE 'orphan' END AS reason
FROM order_feed ANTI JOIN valid_orders USING (feed_id)
LEFT JOIN numbers n ON n.raw_text = order_amt LEFT JOIN numbers p ON p.raw_text = price_rate
LEFT JOIN times t ON t.raw_text = order_dttm LEFT JOIN times e ON e.raw_text = expiration_dttm
