WITH latest AS (
    SELECT account_currency_id AS currency_id, price_rate FROM standing_bids WHERE order_cd = 'btc'
    QUALIFY rank() OVER (PARTITION BY account_currency_id ORDER BY order_dttm DESC) = 1
),
prices AS (
    SELECT currency_id, if(currency_cd = 'btc', 1, price_rate)::DECIMAL(19, 12) AS price
    FROM currencies LEFT JOIN latest USING (currency_id)
)
SELECT client_id, full_name AS trader, round(sum(balance_amt * price), 12) AS portfolio
FROM names JOIN accounts USING (client_id) LEFT JOIN prices USING (currency_id)
GROUP BY 1, 2
