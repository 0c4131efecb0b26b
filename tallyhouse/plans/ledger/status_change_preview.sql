SELECT f.client_id, EXISTS (FROM client_statuses WHERE client_id = f.client_id) AS has_history, count(*) AS changes,
    any_value(s.status_code) AS old_status_code, last(f.status_code ORDER BY feed_id) AS new_status_code,
    count(*) FILTER (f.valid_from < s.valid_from) AS back_dated
FROM valid_statuses f LEFT JOIN current_client_statuses s ON s.client_id = f.client_id
WHERE f.client_id IS NOT NULL
GROUP BY f.client_id
