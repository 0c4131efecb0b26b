SELECT * EXCLUDE (kind_no),
    sum(entry_amt) OVER (PARTITION BY account_id ORDER BY entry_dttm, kind_no, source_id) AS running_amt
FROM movements
