SELECT order_id, order_dttm::DATE AS order_date, base_cd, quote_cd, order_type_code, price_rate,
    median(price_rate::DOUBLE) OVER (PARTITION BY order_date, base_cd, quote_cd) AS median_price
FROM placed WHERE base_cd IS NOT NULL AND quote_cd IS NOT NULL
QUALIFY price_rate NOT BETWEEN median_price / 4 AND median_price * 4
