SELECT order_id, account_currency_id AS base_currency_id, order_currency_id AS quote_currency_id,
    row_number() OVER series AS seq_no, price_rate, avg(price_rate) OVER (series ROWS 2 PRECEDING) AS moving_avg
FROM placed WHERE is_buy AND account_currency_id IS NOT NULL AND order_currency_id IS NOT NULL
WINDOW series AS (PARTITION BY account_currency_id, order_currency_id ORDER BY order_dttm, order_id)
