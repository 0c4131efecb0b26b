WITH RECURSIVE expired AS MATERIALIZED (
    SELECT order_id, o.account_id, row_number() OVER (PARTITION BY o.account_id ORDER BY order_id) AS turn,
        round(before_fee * (1 + coalesce(fee_share, 0))::DECIMAL(7, 6), 12)::DECIMAL(38, 12) AS locked_amt
    FROM resting o LEFT JOIN tiers_in_force t ON t.client_id = o.client_id AND t.moment = o.order_dttm
    WHERE expiration_dttm <= TIMESTAMP '2019-07-03'
),
releases (account_id, turn, released_amt, balance_after, frozen_after) AS (
    SELECT account_id, 0::BIGINT, 0::DECIMAL(38, 12), balance_amt::DECIMAL(38, 12), frozen_balance_amt::DECIMAL(38, 12)
    FROM accounts
    UNION ALL
    SELECT e.account_id, e.turn, least(locked_amt, frozen_after) AS moved, balance_after + moved, frozen_after - moved
    FROM releases r JOIN expired e ON e.account_id = r.account_id AND e.turn = r.turn + 1
)
SELECT order_id, account_id,
    (SELECT max(order_status_id) FROM order_statuses) + row_number() OVER (ORDER BY order_id) AS order_status_id,
    'DENIED' AS order_status_code, TIMESTAMP '2019-07-03' AS valid_from, locked_amt, released_amt, balance_after, frozen_after
FROM expired LEFT JOIN releases USING (account_id, turn)
