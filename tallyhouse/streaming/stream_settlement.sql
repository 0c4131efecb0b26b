SELECT account_id, count(*) AS posting_count, any_value(balance_amt) + sum(balance_delta) AS balance_amt,
    any_value(frozen_balance_amt) + sum(frozen_delta) AS frozen_balance_amt
FROM postings JOIN accounts USING (account_id) GROUP BY account_id
