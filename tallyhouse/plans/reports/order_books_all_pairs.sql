SELECT order_id, base_cd, quote_cd,
    (row_number() OVER (PARTITION BY base_cd, quote_cd ORDER BY order_dttm DESC, order_id))::INTEGER AS place,
    order_type_code, order_amt, order_dttm
FROM placed WHERE current_code = 'ACTIVE' AND base_cd IS NOT NULL AND quote_cd IS NOT NULL
QUALIFY place <= 10
