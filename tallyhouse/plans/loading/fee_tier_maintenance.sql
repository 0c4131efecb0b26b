WITH inserted AS (
    FROM fee_rates UNION ALL SELECT coalesce(max(status_code), 0) + 1, 'PLATINUM', 0.01 FROM fee_rates
),
updated AS (SELECT * REPLACE (if(status_nm = 'PLATINUM', 0.02, fee_rate) AS fee_rate) FROM inserted)
SELECT 1 AS step_no, * FROM inserted
UNION ALL SELECT 2, * FROM updated
UNION ALL SELECT 3, * FROM updated
WHERE status_nm != 'PLATINUM' OR EXISTS (FROM updated u JOIN client_statuses USING (status_code) WHERE u.status_nm = 'PLATINUM')
