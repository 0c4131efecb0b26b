SELECT o.account_id, count(*) AS expired_orders, min(expiration_dttm) AS oldest_expiry,
    sum(round(before_fee * (1 + coalesce(fee_share, 0))::DECIMAL(7, 6), 12)) AS locked_amt,
    least(locked_amt, any_value(frozen_balance_amt)) AS releasable_amt
FROM resting o JOIN accounts a ON a.account_id = o.account_id
LEFT JOIN tiers_in_force t ON t.client_id = o.client_id AND t.moment = o.order_dttm
WHERE expiration_dttm <= TIMESTAMP '2019-07-03' GROUP BY o.account_id
