SELECT client_id, count(*) FILTER (buyer_id = seller_id) AS self_trades, count(*) AS all_trades,
    self_trades / all_trades AS self_share,
    min(transaction_dttm) FILTER (buyer_id = seller_id) AS first_dttm,
    max(transaction_dttm) FILTER (buyer_id = seller_id) AS last_dttm
FROM (SELECT buyer_id AS client_id, * FROM counterparties UNION SELECT seller_id, * FROM counterparties)
GROUP BY client_id HAVING self_trades > 0
