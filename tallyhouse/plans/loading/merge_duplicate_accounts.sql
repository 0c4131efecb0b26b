WITH grouped AS (
    SELECT *, min(account_id) OVER own AS lowest, sum(balance_amt) OVER own AS free, sum(frozen_balance_amt) OVER own AS frozen,
        CASE WHEN client_id IS NULL OR currency_id IS NULL OR count(*) OVER own = 1 THEN 'untouched'
            WHEN least(free, frozen) < 0 OR greatest(free, frozen) >= 1000 THEN 'refused'
            WHEN account_id = lowest THEN 'survivor' ELSE 'merged' END AS outcome,
        if(outcome = 'merged', lowest, account_id) AS surviving_id
    FROM accounts WINDOW own AS (PARTITION BY client_id, currency_id)
)
SELECT account_id, outcome, surviving_id,
    (CASE outcome WHEN 'survivor' THEN free WHEN 'merged' THEN NULL ELSE balance_amt END)::DECIMAL(15, 12) AS balance_amt,
    (CASE outcome WHEN 'survivor' THEN frozen WHEN 'merged' THEN NULL ELSE frozen_balance_amt END)::DECIMAL(15, 12)
        AS frozen_balance_amt,
    if(outcome = 'merged', NULL, (
        SELECT count(*) FROM transfers JOIN grouped moved USING (account_id) WHERE moved.surviving_id = g.account_id
    )) AS transfer_count,
    if(outcome = 'merged', NULL, (
        SELECT count(*) FROM spot_orders JOIN grouped moved USING (account_id) WHERE moved.surviving_id = g.account_id
    )) AS order_count
FROM grouped g
