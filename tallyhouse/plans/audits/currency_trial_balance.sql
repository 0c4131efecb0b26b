SELECT currency_cd, count(*) AS account_count, sum(balance_amt + frozen_balance_amt) AS owed_amt,
    coalesce(sum(net_amt), 0) AS paid_in_amt, owed_amt - paid_in_amt AS unbacked_amt
FROM accounts JOIN currencies USING (currency_id) LEFT JOIN net_inflows USING (account_id)
GROUP BY currency_cd
