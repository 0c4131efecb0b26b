WITH first_trades AS (SELECT order_id, min(transaction_dttm) AS traded_at FROM sides GROUP BY order_id)
SELECT order_dttm::DATE AS order_date, base_cd, quote_cd, order_type_code, count(*) AS placed,
    count(*) FILTER (current_code = 'PENDING') AS pending, count(*) FILTER (current_code = 'ACTIVE') AS active,
    count(*) FILTER (current_code = 'DENIED') AS denied, count(*) FILTER (current_code = 'COMPLETED') AS completed,
    count(*) - pending - active - denied - completed AS other,
    count(traded_at) AS traded, median(epoch(traded_at) - epoch(order_dttm)) AS median_wait
FROM placed LEFT JOIN first_trades USING (order_id) WHERE base_cd IS NOT NULL AND quote_cd IS NOT NULL
GROUP BY 1, 2, 3, 4
