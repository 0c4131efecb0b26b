WITH appearances AS (
    SELECT s.order_id, s.account_id, s.status_code != t.status_code AS tier_changed,
        round(s.before_fee * (1 + t.fee_share)::DECIMAL(7, 6), 12)::DECIMAL(38, 12) AS frozen_amt,
        round(s.order_amt::DECIMAL(19, 12) * (1 + s.fee_share)::DECIMAL(7, 6), 12)::DECIMAL(19, 12) AS gross,
        round(if(s.side = 'buy', gross * s.price_rate, gross), 12) AS released
    FROM tiered_sides s JOIN tiers_in_force t ON t.client_id = s.client_id AND t.moment = s.order_dttm
)
SELECT order_id, account_id, count(*) AS releases, frozen_amt, sum(released) AS released_amt,
    frozen_amt - released_amt AS residual_amt, bool_or(tier_changed) AS tier_changed
FROM appearances GROUP BY order_id, account_id, frozen_amt HAVING count(released) = count(*) AND residual_amt != 0
