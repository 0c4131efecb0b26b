SELECT trading_pair, date_trunc('hour', transaction_dttm) AS hour_dttm, count(*) AS trade_count,
    sum(order_amt) AS volume, max(price_rate) AS high, min(price_rate) AS low
FROM priced_trades GROUP BY 1, 2
