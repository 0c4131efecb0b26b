WITH prices AS (
    SELECT currency_id, if(currency_cd = 'btc', 1, (
        SELECT price_rate FROM placed
        WHERE is_buy AND account_currency_id = currency_id AND order_cd = 'btc' AND current_code != 'DENIED'
        ORDER BY order_dttm DESC, order_id DESC LIMIT 1
    ))::DECIMAL(15, 12) AS price
    FROM currencies
),
totals AS (
    SELECT client_id, count(*) AS priced_accounts,
        round(sum((balance_amt + frozen_balance_amt - coalesce(net_amt, 0))::DECIMAL(23, 12) * price), 12) AS profit_btc
    FROM accounts JOIN good_standing USING (client_id) JOIN prices USING (currency_id)
    LEFT JOIN net_inflows USING (account_id)
    WHERE price IS NOT NULL GROUP BY client_id
)
SELECT client_id, (row_number() OVER (ORDER BY profit_btc DESC, client_id))::INTEGER AS place, profit_btc, priced_accounts
FROM totals QUALIFY place <= 100
