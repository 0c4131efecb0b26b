SELECT *, least(balance_amt, frozen_balance_amt) < 0 OR greatest(balance_amt, frozen_balance_amt) >= 1000 AS out_of_range
FROM (
    SELECT account_id, any_value(balance_amt) + coalesce(sum(balance_delta), 0) AS balance_amt,
        any_value(frozen_balance_amt) + coalesce(sum(frozen_delta), 0) AS frozen_balance_amt
    FROM accounts LEFT JOIN postings USING (account_id)
    GROUP BY account_id
)
