SELECT *, sum(deposited_amt - withdrawn_amt) OVER (PARTITION BY currency_cd ORDER BY flow_date) AS cumulative_net_amt
FROM (
    SELECT currency_cd, operation_dttm::DATE AS flow_date, count(*) AS transfer_count,
        count(DISTINCT account_id) AS account_count,
        sum(if(operation_code = 'WITHDRAWAL', 0, operation_amt)) AS deposited_amt,
        sum(if(operation_code = 'WITHDRAWAL', operation_amt, 0)) AS withdrawn_amt
    FROM transfers JOIN accounts USING (account_id) JOIN currencies USING (currency_id) GROUP BY 1, 2
)
