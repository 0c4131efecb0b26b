WITH smoothed AS (
    SELECT account_cd, row_number() OVER series AS seq_no, avg(price_rate) OVER (series ROWS 2 PRECEDING) AS mean
    FROM placed
    WHERE is_buy AND order_cd = 'btc'
        AND order_dttm BETWEEN TIMESTAMP '2019-07-01 12:00:00' AND TIMESTAMP '2019-07-01 13:00:00'
    WINDOW series AS (PARTITION BY account_cd ORDER BY order_dttm, order_id)
)
SELECT count(*) AS points,
    if(count(DISTINCT a.mean::DECIMAL(17, 13)) > 1 AND count(DISTINCT b.mean::DECIMAL(17, 13)) > 1,
        corr(a.mean, b.mean), NULL)::DECIMAL(5, 3) AS pearson_corr
FROM smoothed a JOIN smoothed b USING (seq_no) WHERE a.account_cd = 'ltc' AND b.account_cd = 'eth'
