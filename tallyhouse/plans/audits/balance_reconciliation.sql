SELECT account_id, balance_amt, sum(if(entry_kind = 'transfer', entry_amt, 0)) AS transfer_amt,
    sum(if(entry_kind = 'freeze', -entry_amt, 0)) AS freeze_amt,
    sum(if(entry_kind LIKE '%credit', entry_amt, 0)) AS credit_amt,
    balance_amt - (transfer_amt - freeze_amt + credit_amt) AS difference_amt
FROM accounts LEFT JOIN movements USING (account_id) GROUP BY 1, 2 HAVING difference_amt != 0
