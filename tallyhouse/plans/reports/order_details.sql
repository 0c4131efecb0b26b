SELECT order_id, o.client_id, base_cd, quote_cd,
    (SELECT count(*) FROM accounts a WHERE a.client_id = o.client_id AND a.currency_id = order_currency_id) AS sibling_count,
    sibling_id AS sibling_account_id, fee_rate, current_code AS order_status_code
FROM placed o LEFT JOIN current_tiers t ON t.client_id = o.client_id
