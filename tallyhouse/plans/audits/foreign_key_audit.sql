WITH links (child_table, column_name, parent_table, link_values) AS (
    SELECT 'accounts', 'client_id', 'traders', list(client_id) FROM accounts
    UNION ALL SELECT 'accounts', 'currency_id', 'currencies', list(currency_id) FROM accounts
    UNION ALL SELECT 'client_statuses', 'client_id', 'traders', list(client_id) FROM client_statuses
    UNION ALL SELECT 'client_statuses', 'status_code', 'fee_rates', list(status_code) FROM client_statuses
    UNION ALL SELECT 'transfers', 'account_id', 'accounts', list(account_id) FROM transfers
    UNION ALL SELECT 'spot_orders', 'account_id', 'accounts', list(account_id) FROM spot_orders
    UNION ALL SELECT 'spot_orders', 'order_currency_id', 'currencies', list(order_currency_id) FROM spot_orders
    UNION ALL SELECT 'order_statuses', 'order_id', 'spot_orders', list(order_id) FROM order_statuses
    UNION ALL SELECT 'trades', 'order_a_id', 'spot_orders', list(order_a_id) FROM trades
    UNION ALL SELECT 'trades', 'order_b_id', 'spot_orders', list(order_b_id) FROM trades
    UNION ALL SELECT 'order_feed', 'account_id', 'accounts', list(account_id) FROM (SELECT DISTINCT * FROM order_feed)
    UNION ALL SELECT 'order_feed', 'order_currency_id', 'currencies', list(order_currency_id) FROM (SELECT DISTINCT * FROM order_feed)
    UNION ALL SELECT 'transfer_feed', 'account_id', 'accounts', list(account_id) FROM (SELECT DISTINCT * FROM transfer_feed)
    UNION ALL SELECT 'status_feed', 'client_id', 'traders', list(client_id) FROM (SELECT DISTINCT * FROM status_feed)
    UNION ALL SELECT 'status_feed', 'status_code', 'fee_rates', list(status_code) FROM (SELECT DISTINCT * FROM status_feed)
),
parents (parent_table, link, known) AS (
    SELECT 'traders', client_id, true FROM traders
    UNION ALL SELECT 'currencies', currency_id, true FROM currencies
    UNION ALL SELECT 'fee_rates', status_code, true FROM fee_rates
    UNION ALL SELECT 'accounts', account_id, true FROM accounts
    UNION ALL SELECT 'spot_orders', order_id, true FROM spot_orders
),
uses AS (
    SELECT child_table, column_name, link, known, true AS used
    FROM (SELECT * EXCLUDE (link_values), unnest(link_values) AS link FROM links) LEFT JOIN parents USING (parent_table, link)
)
SELECT child_table, column_name, parent_table, count(used) AS child_rows, count(used) - count(link) AS null_rows,
    count(link) FILTER (known IS NULL) AS orphan_rows, count(DISTINCT link) FILTER (known IS NULL) AS orphan_keys
FROM links LEFT JOIN uses USING (child_table, column_name) GROUP BY 1, 2, 3
