WITH per_status AS (
    SELECT transaction_id, side, order_amt::DECIMAL(19, 12) * fee_share AS fee, price_rate, order_nm
    FROM sides JOIN placed USING (order_id) JOIN traders USING (client_id)
    JOIN client_statuses USING (client_id) JOIN tiers USING (status_code)
    WHERE transaction_dttm BETWEEN TIMESTAMP '2019-07-01 12:30:00' AND TIMESTAMP '2019-07-01 13:00:00'
)
SELECT *, spread + fee AS total FROM (
    SELECT a.order_nm AS coin, sum(abs(a.price_rate - b.price_rate)) AS spread, round(sum(a.fee + b.fee), 12) AS fee
    FROM per_status a JOIN per_status b USING (transaction_id)
    WHERE a.side = 'buy' AND b.side = 'sell' AND a.order_nm IS NOT NULL
    GROUP BY ALL
)
