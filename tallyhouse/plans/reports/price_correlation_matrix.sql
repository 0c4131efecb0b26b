WITH smoothed AS (
    SELECT order_dttm::DATE AS order_date, account_cd, row_number() OVER series AS seq_no,
        avg(price_rate) OVER (series ROWS 2 PRECEDING) AS mean
    FROM placed WHERE is_buy AND order_cd = 'btc' AND account_cd != 'btc'
    WINDOW series AS (PARTITION BY order_dttm::DATE, account_cd ORDER BY order_dttm, order_id)
)
SELECT order_date, a.account_cd AS currency_a, b.account_cd AS currency_b, count(*) AS points,
    if(count(DISTINCT a.mean::DECIMAL(17, 13)) > 1 AND count(DISTINCT b.mean::DECIMAL(17, 13)) > 1,
        corr(a.mean, b.mean), NULL)::DECIMAL(5, 3) AS pearson_corr
FROM smoothed a JOIN smoothed b USING (order_date, seq_no) WHERE a.account_cd < b.account_cd
GROUP BY 1, 2, 3
