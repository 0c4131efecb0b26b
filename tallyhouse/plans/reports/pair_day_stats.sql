SELECT sum(order_amt) AS volume, max(price_rate) AS high, min(price_rate) AS low
FROM priced_trades WHERE trading_pair = 'eth/btc' AND transaction_dttm::DATE = DATE '2019-07-01'
