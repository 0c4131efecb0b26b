SELECT account_id, min(operation_id) FILTER (running_amt < 0) AS first_operation_id,
    arg_min(operation_dttm, operation_id) FILTER (running_amt < 0) AS first_dttm,
    count(*) FILTER (running_amt < 0) AS overdrawn_rows, count(*) FILTER (running_amt < 0 AND before >= 0) AS episodes,
    min(running_amt) AS lowest_amt, arg_max(running_amt, operation_id) AS final_amt
FROM (SELECT *, lag(running_amt, 1, 0) OVER (PARTITION BY account_id ORDER BY operation_id) AS before FROM signed_transfers)
GROUP BY account_id HAVING overdrawn_rows > 0
