SELECT * FROM (
    SELECT 'transfers', min(operation_id), max(operation_id), count(*) FROM transfers
    GROUP BY account_id, operation_code, operation_amt, external_wallet_no, operation_dttm
    UNION ALL
    SELECT 'spot_orders', min(order_id), max(order_id), count(*) FROM spot_orders
    GROUP BY account_id, order_type_code, order_amt, order_currency_id, price_rate, order_dttm, expiration_dttm
    UNION ALL
    SELECT 'trades', min(transaction_id), max(transaction_id), count(*) FROM trades
    GROUP BY order_a_id, order_b_id, transaction_dttm
) alike (table_name, first_id, last_id, copies)
WHERE copies > 1
