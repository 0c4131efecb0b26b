SELECT account_id, count(*) AS transfer_count, sum(if(operation_code = 'WITHDRAWAL', 0, operation_amt)) AS deposited_amt,
    sum(if(operation_code = 'WITHDRAWAL', operation_amt, 0)) AS withdrawn_amt, deposited_amt - withdrawn_amt AS net_amt
FROM transfers WHERE account_id IS NOT NULL GROUP BY account_id
