WITH statuses (history, status_id, owner_id, valid_from, valid_to) AS (
    SELECT 'client', client_status_id, client_id, valid_from, valid_to FROM client_statuses
    UNION ALL SELECT 'order', order_status_id, order_id, valid_from, valid_to FROM order_statuses
),
followed AS (
    SELECT s.*, arg_min(later.valid_from, later.status_id) AS next_from,
        bool_or(later.valid_to = TIMESTAMP '9999-01-01') AS later_open
    FROM statuses s
    LEFT JOIN statuses later ON later.history = s.history AND later.owner_id = s.owner_id AND later.status_id > s.status_id
    GROUP BY ALL
)
SELECT * FROM (
    SELECT history, status_id, unnest([
        if(valid_to < valid_from, 'inverted', NULL),
        if(valid_to < next_from, 'gap', NULL),
        if(valid_to > next_from, 'overlap', NULL),
        if(valid_to = TIMESTAMP '9999-01-01' AND later_open, 'extra_open', NULL),
        if(owner_id IS NULL, 'no_owner', NULL)
    ]) AS problem, owner_id, valid_from, valid_to
    FROM followed
) WHERE problem IS NOT NULL
