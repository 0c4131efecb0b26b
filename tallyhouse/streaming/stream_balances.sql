SELECT *, balance_amt < 0 AS overdrawn FROM (
    SELECT account_id, count(*) AS transfer_count,
        sum(if(operation_code = 'WITHDRAWAL', -operation_amt, operation_amt)) AS net_amt,
        any_value(balance_amt) + net_amt AS balance_amt, max(operation_dttm) AS last_dttm
    FROM valid_transfers JOIN accounts USING (account_id) GROUP BY account_id
)
