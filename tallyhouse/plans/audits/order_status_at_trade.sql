SELECT transaction_id, side, order_id, count(*) FILTER (covers) AS covering_rows,
    string_agg(DISTINCT order_status_code, ',' ORDER BY order_status_code) FILTER (covers) AS status_codes,
    min(valid_from) FILTER (order_status_code = 'ACTIVE') AS active_from,
    active_from IS NULL OR active_from > any_value(transaction_dttm) AS before_active
FROM (
    SELECT *, valid_from <= transaction_dttm AND transaction_dttm < valid_to AS covers
    FROM sides LEFT JOIN order_statuses USING (order_id) WHERE order_id IS NOT NULL
) GROUP BY 1, 2, 3
