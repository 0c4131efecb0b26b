WITH releases AS (
    SELECT own_account_id, round(order_amt::DECIMAL(19, 12) * (1 + fee_share)::DECIMAL(7, 6), 12)::DECIMAL(19, 12) AS gross,
        round(if(side = 'buy', gross * price_rate, gross), 12) AS released
    FROM tiered_sides JOIN settled USING (transaction_id)
)
SELECT *, frozen_balance_amt - freeze_amt + release_amt AS difference_amt FROM (
    SELECT account_id, frozen_balance_amt::DECIMAL(38, 12) AS frozen_balance_amt,
        (SELECT coalesce(-sum(entry_amt), 0) FROM movements WHERE entry_kind = 'freeze' AND account_id = a.account_id)
            AS freeze_amt,
        (SELECT coalesce(sum(released), 0) FROM releases WHERE own_account_id = a.account_id) AS release_amt
    FROM accounts a
) WHERE difference_amt != 0
