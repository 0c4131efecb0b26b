SELECT trading_pair, q[1] AS percentile25, q[2] AS percentile50, q[3] AS percentile75 FROM (
    SELECT account_nm || '/' || order_nm AS trading_pair, quantile_cont(price_rate::DOUBLE, [0.25, 0.5, 0.75]) AS q
    FROM standing_bids WHERE trading_pair IS NOT NULL GROUP BY ALL
)
