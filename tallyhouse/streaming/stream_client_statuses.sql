WITH history (origin, row_id) AS (SELECT 'stored', * FROM client_statuses UNION ALL SELECT 'feed', * FROM valid_statuses)
SELECT * EXCLUDE (valid_to), coalesce((
    SELECT arg_min(later.valid_from, later.feed_id) FROM valid_statuses later
    WHERE later.client_id = h.client_id AND (h.origin = 'stored' OR later.feed_id > h.row_id)
        AND h.valid_to = TIMESTAMP '9999-01-01' AND later.valid_from != TIMESTAMP '9999-01-01'
), valid_to) AS valid_to
FROM history h
