WITH checked AS (
    SELECT t.transaction_id, a.order_id IS NOT NULL AND b.order_id IS NOT NULL AS complete,
        NOT complete AS missing_order,
        EXISTS (FROM sides s WHERE s.order_id = order_a_id AND s.transaction_id < t.transaction_id)
            OR EXISTS (FROM sides s WHERE s.order_id = order_b_id AND s.transaction_id < t.transaction_id) AS order_reused,
        complete AND (a.order_type_code != 'BUY' OR b.order_type_code != 'SELL') AS wrong_side,
        complete AND (a.order_currency_id = b.account_currency_id AND b.order_currency_id = a.account_currency_id)
            IS NOT TRUE AS wrong_pair,
        a.order_amt != b.order_amt AS unequal_amount,
        a.price_rate < b.price_rate AS not_crossing,
        complete AND (transaction_dttm < a.order_dttm OR transaction_dttm < b.order_dttm) AS before_order
    FROM trades t LEFT JOIN placed a ON a.order_id = order_a_id LEFT JOIN placed b ON b.order_id = order_b_id
)
SELECT transaction_id, problem FROM checked UNPIVOT (found FOR problem IN (
    missing_order, order_reused, wrong_side, wrong_pair, unequal_amount, not_crossing, before_order
)) WHERE found
