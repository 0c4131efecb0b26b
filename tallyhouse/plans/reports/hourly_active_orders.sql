WITH active AS (
    SELECT DISTINCT hour_dttm, order_id
    FROM generate_series(TIMESTAMP '2019-06-18', TIMESTAMP '2019-07-03', INTERVAL 1 HOUR) hours (hour_dttm)
    JOIN order_statuses ON valid_from <= hour_dttm AND hour_dttm < valid_to
    WHERE order_status_code = 'ACTIVE'
)
SELECT hour_dttm, base_cd, quote_cd, order_type_code, count(*) AS order_count, sum(order_amt) AS active_amt
FROM active JOIN placed USING (order_id) WHERE base_cd IS NOT NULL AND quote_cd IS NOT NULL GROUP BY ALL
