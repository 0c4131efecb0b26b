SELECT *, spread + fee AS total FROM (
    SELECT a.transaction_dttm::DATE AS trade_date, a.order_nm AS coin, count(*) AS trade_count,
        sum(abs(a.price_rate - b.price_rate)) AS spread,
        round(sum(a.order_amt::DECIMAL(19, 12) * a.fee_share + b.order_amt::DECIMAL(19, 12) * b.fee_share), 12) AS fee
    FROM tiered_sides a JOIN tiered_sides b USING (transaction_id)
    WHERE a.side = 'buy' AND b.side = 'sell' AND a.order_nm IS NOT NULL AND a.fee_share + b.fee_share IS NOT NULL
    GROUP BY ALL
)
