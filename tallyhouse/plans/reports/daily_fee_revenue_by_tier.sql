SELECT transaction_dttm::DATE AS trade_date, status_code, order_cd AS currency_cd, count(*) AS side_count,
    sum(order_amt) AS volume, round(sum(order_amt::DECIMAL(19, 12) * fee_share), 12) AS fee_amt,
    round(sum(order_amt::DECIMAL(19, 12) * ((SELECT max(fee_share) FROM tiers) - fee_share)), 12) AS discount_amt
FROM tiered_sides WHERE fee_share IS NOT NULL AND order_cd IS NOT NULL
GROUP BY 1, 2, 3
