WITH history AS (
    SELECT NULL::BIGINT AS added_by, * FROM order_statuses
    UNION ALL
    SELECT transaction_id,
        (SELECT coalesce(max(order_status_id), 0) FROM order_statuses) + row_number() OVER (ORDER BY transaction_id, side),
        order_id, 'COMPLETED', transaction_dttm, TIMESTAMP '9999-01-01'
    FROM settling_sides
)
SELECT * EXCLUDE (added_by, valid_to), coalesce((
    SELECT arg_min(s.transaction_dttm, s.transaction_id) FROM settling_sides s
    WHERE s.order_id = h.order_id AND (h.added_by IS NULL OR s.transaction_id > h.added_by)
        AND h.valid_to = TIMESTAMP '9999-01-01' AND s.transaction_dttm != TIMESTAMP '9999-01-01'
), valid_to) AS valid_to
FROM history h
