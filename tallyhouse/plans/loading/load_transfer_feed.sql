SELECT feed_id, NULL::VARCHAR AS reason, valid_transfers.* EXCLUDE (feed_id) FROM valid_transfers
UNION ALL BY NAME
SELECT DISTINCT feed_id, CASE
    WHEN operation_code IS NULL OR operation_amt IS NULL OR external_wallet_no IS NULL OR operation_dttm IS NULL
        THEN 'missing'
    WHEN n.amount IS NULL OR t.parsed IS NULL THEN 'unreadable'
    WHEN length(operation_code) > 13 OR length(external_wallet_no) > 100 THEN 'too_long'
    WHEN operation_code NOT IN ('REPLENISHMENT', 'WITHDRAWAL') THEN 'check'
    ELSE 'orphan' END AS reason
FROM transfer_feed ANTI JOIN valid_transfers USING (feed_id)
LEFT JOIN numbers n ON n.raw_text = operation_amt LEFT JOIN times t ON t.raw_text = operation_dttm
