WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_type_code, account_currency_id, order_currency_id, order_amt
        ORDER BY if(is_buy, -price_rate, price_rate), order_dttm, order_id
    ) AS match_rank
    FROM resting
)
SELECT a.order_id AS order_a_id, b.order_id AS order_b_id, order_amt, a.price_rate AS buy_price,
    b.price_rate AS sell_price, match_rank, greatest(a.order_dttm, b.order_dttm) + to_seconds(3) AS transaction_dttm
FROM ranked a JOIN ranked b USING (order_amt, match_rank)
WHERE a.is_buy AND b.order_type_code = 'SELL' AND a.price_rate >= b.price_rate
    AND a.account_currency_id = b.order_currency_id AND b.account_currency_id = a.order_currency_id
