SELECT base_cd, quote_cd, order_type_code, count(*) AS order_count, sum(order_amt) AS active_amt,
    if(order_type_code = 'BUY', max(price_rate), min(price_rate)) AS best_price, max(order_dttm) AS newest_dttm
FROM placed
WHERE base_cd IS NOT NULL AND quote_cd IS NOT NULL AND order_id IN (
    SELECT order_id FROM order_statuses GROUP BY order_id HAVING arg_max(order_status_code, order_status_id) = 'ACTIVE'
)
GROUP BY 1, 2, 3
