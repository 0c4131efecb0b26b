SELECT *, count(*) AS copies FROM (
    SELECT 'accounts', 'client_id,currency_id', client_id || ',' || currency_id FROM accounts
    UNION ALL SELECT 'traders', 'client_id', client_id::VARCHAR FROM traders
    UNION ALL SELECT 'currencies', 'currency_id', currency_id::VARCHAR FROM currencies
    UNION ALL SELECT 'fee_rates', 'status_code', status_code::VARCHAR FROM fee_rates
    UNION ALL SELECT 'accounts', 'account_id', account_id::VARCHAR FROM accounts
    UNION ALL SELECT 'client_statuses', 'client_status_id', client_status_id::VARCHAR FROM client_statuses
    UNION ALL SELECT 'transfers', 'operation_id', operation_id::VARCHAR FROM transfers
    UNION ALL SELECT 'spot_orders', 'order_id', order_id::VARCHAR FROM spot_orders
    UNION ALL SELECT 'order_statuses', 'order_status_id', order_status_id::VARCHAR FROM order_statuses
    UNION ALL SELECT 'trades', 'transaction_id', transaction_id::VARCHAR FROM trades
    UNION ALL SELECT 'order_feed', 'feed_id', feed_id::VARCHAR FROM order_feed
    UNION ALL SELECT 'transfer_feed', 'feed_id', feed_id::VARCHAR FROM transfer_feed
    UNION ALL SELECT 'status_feed', 'feed_id', feed_id::VARCHAR FROM status_feed
) keys (table_name, key_columns, key_value)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
