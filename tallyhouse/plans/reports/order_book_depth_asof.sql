WITH active AS (
    SELECT order_id FROM order_statuses
    WHERE valid_from <= TIMESTAMP '2019-07-01 12:30:00' AND TIMESTAMP '2019-07-01 12:30:00' < valid_to
    GROUP BY order_id HAVING arg_max(order_status_code, order_status_id) = 'ACTIVE'
),
levels AS (
    SELECT base_cd, quote_cd, order_type_code, price_rate, count(*) AS order_count, sum(order_amt) AS level_amt
    FROM placed JOIN active USING (order_id) WHERE base_cd IS NOT NULL AND quote_cd IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER ladder AS level_no, sum(level_amt) OVER ladder AS cumulative_amt FROM levels
WINDOW ladder AS (
    PARTITION BY base_cd, quote_cd, order_type_code ORDER BY if(order_type_code = 'BUY', -price_rate, price_rate)
)
