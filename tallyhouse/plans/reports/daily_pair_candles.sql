SELECT trading_pair, transaction_dttm::DATE AS trade_date, count(*) AS trade_count, sum(order_amt) AS volume,
    first(price_rate ORDER BY transaction_dttm, transaction_id) AS open_price,
    max(price_rate) AS high, min(price_rate) AS low,
    last(price_rate ORDER BY transaction_dttm, transaction_id) AS close_price,
    sum(price_rate::DOUBLE * order_amt::DOUBLE) / sum(order_amt) AS vwap
FROM priced_trades GROUP BY 1, 2
