SELECT order_id, order_type_code, order_amt, order_dttm FROM placed JOIN open_order_statuses USING (order_id)
WHERE order_status_code = 'ACTIVE' AND (is_buy, account_cd, order_cd) IN ((true, 'btc', 'bch'), (false, 'bch', 'btc'))
ORDER BY order_dttm DESC, order_id LIMIT 10
