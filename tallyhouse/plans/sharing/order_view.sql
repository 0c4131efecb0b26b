SELECT order_id, order_type_code, account_cd || '/' || order_cd AS trading_pair, price_rate, order_dttm, expiration_dttm
FROM placed WHERE trading_pair IS NOT NULL
