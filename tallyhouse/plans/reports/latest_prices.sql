SELECT order_id, account_cd AS currency_cd, price_rate, order_dttm FROM placed
WHERE is_buy AND order_cd = 'btc' AND account_cd IS NOT NULL AND current_code != 'DENIED'
QUALIFY order_dttm = max(order_dttm) OVER (PARTITION BY account_currency_id)
