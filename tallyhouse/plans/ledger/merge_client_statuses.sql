WITH history AS (
    SELECT false AS added, * FROM client_statuses
    UNION ALL
    SELECT true, (SELECT coalesce(max(client_status_id), 0) FROM client_statuses) + row_number() OVER (ORDER BY feed_id),
        * EXCLUDE (feed_id)
    FROM valid_statuses
)
SELECT * EXCLUDE (added, valid_to), coalesce((
    SELECT arg_min(later.valid_from, later.client_status_id) FROM history later
    WHERE later.added AND later.client_id = h.client_id AND later.client_status_id > h.client_status_id
        AND h.valid_to = TIMESTAMP '9999-01-01' AND later.valid_from != TIMESTAMP '9999-01-01'
), valid_to) AS valid_to
FROM history h
