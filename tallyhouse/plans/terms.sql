WITH open_client_statuses AS (SELECT * FROM client_statuses WHERE valid_to = TIMESTAMP '9999-01-01'),
open_order_statuses AS (SELECT * FROM order_statuses WHERE valid_to = TIMESTAMP '9999-01-01'),
current_client_statuses AS (
    SELECT * FROM open_client_statuses WHERE client_id IS NOT NULL
    QUALIFY client_status_id = max(client_status_id) OVER (PARTITION BY client_id)
),
current_order_statuses AS (
    SELECT * FROM open_order_statuses WHERE order_id IS NOT NULL
    QUALIFY order_status_id = max(order_status_id) OVER (PARTITION BY order_id)
),
good_standing AS (SELECT client_id FROM current_client_statuses WHERE verified_flg AND NOT frozen_flg),
names AS (SELECT client_id, concat(first_nm, ' ', second_nm) AS full_name FROM traders),
tiers AS (SELECT *, (fee_rate::VARCHAR::DECIMAL(7, 4) * 0.01)::DECIMAL(7, 6) AS fee_share FROM fee_rates),
current_tiers AS (SELECT client_id, tiers.* FROM current_client_statuses JOIN tiers USING (status_code)),

-- Every order with its owner, currencies, sibling account and current status; null where a link fails.
placed AS (
    SELECT o.*, own.account_id AS own_account_id, own.client_id, own.currency_id AS account_currency_id,
        held.currency_cd AS account_cd, held.currency_nm AS account_nm,
        named.currency_cd AS order_cd, named.currency_nm AS order_nm,
        o.order_type_code = 'BUY' AS is_buy,
        if(is_buy, account_cd, order_cd) AS base_cd,
        if(is_buy, order_cd, account_cd) AS quote_cd,
        (o.order_amt::DECIMAL(19, 12) * o.price_rate)::DECIMAL(30, 24) AS order_value,
        if(is_buy, order_value, o.order_amt::DECIMAL(30, 24)) AS before_fee,
        (SELECT min(s.account_id) FROM accounts s
         WHERE s.client_id = own.client_id AND s.currency_id = o.order_currency_id) AS sibling_id,
        latest.order_status_code AS current_code
    FROM spot_orders o
    LEFT JOIN accounts own ON own.account_id = o.account_id
    LEFT JOIN currencies held ON held.currency_id = own.currency_id
    LEFT JOIN currencies named ON named.currency_id = o.order_currency_id
    LEFT JOIN current_order_statuses latest ON latest.order_id = o.order_id
),
sides AS (
    SELECT transaction_id, transaction_dttm, 'buy' AS side, order_a_id AS order_id FROM trades
    UNION ALL
    SELECT transaction_id, transaction_dttm, 'sell', order_b_id FROM trades
),
resting AS (SELECT * FROM placed ANTI JOIN sides USING (order_id) WHERE current_code = 'ACTIVE'),
ever_active AS (
    SELECT * FROM placed WHERE order_id IN (SELECT order_id FROM order_statuses WHERE order_status_code = 'ACTIVE')
),
standing_bids AS (
    SELECT placed.* FROM placed JOIN open_order_statuses USING (order_id) WHERE is_buy AND order_status_code != 'DENIED'
),
priced_trades AS (
    SELECT t.*, a.order_amt, a.price_rate, a.order_cd || '/' || b.order_cd AS trading_pair
    FROM trades t JOIN placed a ON a.order_id = t.order_a_id JOIN placed b ON b.order_id = t.order_b_id
    WHERE trading_pair IS NOT NULL
),
counterparties AS (
    SELECT t.*, a.client_id AS buyer_id, b.client_id AS seller_id
    FROM trades t JOIN placed a ON a.order_id = t.order_a_id JOIN placed b ON b.order_id = t.order_b_id
    WHERE a.client_id IS NOT NULL AND b.client_id IS NOT NULL
),

-- The tier in force for a client at each time at which the client placed an order or traded.
tiers_in_force AS (
    SELECT client_id, moment, tiers.*
    FROM (
        SELECT m.client_id, m.moment, s.status_code
        FROM (
            SELECT client_id, order_dttm AS moment FROM placed
            UNION
            SELECT client_id, transaction_dttm FROM sides JOIN placed USING (order_id)
        ) m
        JOIN client_statuses s ON s.client_id = m.client_id AND s.valid_from <= m.moment AND m.moment < s.valid_to
        QUALIFY s.client_status_id = max(s.client_status_id) OVER (PARTITION BY m.client_id, m.moment)
    ) JOIN tiers USING (status_code)
),
tiered_sides AS (
    SELECT s.transaction_id, s.transaction_dttm, s.side, o.*, t.status_code, t.status_nm, t.fee_share
    FROM sides s JOIN placed o USING (order_id)
    LEFT JOIN tiers_in_force t ON t.client_id = o.client_id AND t.moment = s.transaction_dttm
),

settled AS (
    SELECT DISTINCT transaction_id FROM sides JOIN order_statuses USING (order_id) WHERE order_status_code = 'COMPLETED'
),
settling_sides AS (
    SELECT s.*, o.own_account_id, o.sibling_id, o.order_amt, o.price_rate, o.order_value,
        round(o.order_amt::DECIMAL(19, 12) * (1 + t.fee_share)::DECIMAL(7, 6), 12)::DECIMAL(19, 12) AS gross
    FROM sides s ANTI JOIN settled USING (transaction_id)
    LEFT JOIN placed o ON o.order_id = s.order_id
    LEFT JOIN current_tiers t ON t.client_id = o.client_id
    QUALIFY NOT bool_or(o.own_account_id IS NOT NULL AND t.fee_share IS NULL) OVER (PARTITION BY s.transaction_id)
),
postings AS (
    SELECT transaction_id, side || '_release' AS posting, order_id, own_account_id AS account_id,
        0::DECIMAL(38, 12) AS balance_delta,
        -round(if(side = 'buy', gross * price_rate, gross), 12)::DECIMAL(38, 12) AS frozen_delta
    FROM settling_sides WHERE own_account_id IS NOT NULL
    UNION ALL
    SELECT transaction_id, side || '_credit', order_id, sibling_id, round(if(side = 'buy', order_amt, order_value), 12), 0
    FROM settling_sides WHERE sibling_id IS NOT NULL
),

signed_transfers AS (
    SELECT *, if(operation_code = 'REPLENISHMENT', operation_amt, -operation_amt) AS signed_amt,
        sum(signed_amt) OVER (PARTITION BY account_id ORDER BY operation_id) AS running_amt
    FROM transfers WHERE account_id IS NOT NULL
),
net_inflows AS (
    SELECT account_id, sum(if(operation_code = 'WITHDRAWAL', -operation_amt, operation_amt)) AS net_amt
    FROM transfers GROUP BY account_id
),
account_profits AS (
    SELECT client_id, full_name, account_id, currency_cd, balance_amt - net_amt AS profit
    FROM accounts JOIN net_inflows USING (account_id) JOIN currencies USING (currency_id)
    JOIN good_standing USING (client_id) JOIN names USING (client_id)
),
movements AS (
    SELECT 1 AS kind_no, 'transfer' AS entry_kind, operation_id AS source_id, account_id,
        operation_dttm AS entry_dttm, signed_amt::DECIMAL(38, 12) AS entry_amt
    FROM signed_transfers SEMI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 2, 'freeze', order_id, own_account_id, order_dttm, -round(before_fee * (1 + fee_share)::DECIMAL(7, 6), 12)
    FROM ever_active o JOIN tiers_in_force t ON t.client_id = o.client_id AND t.moment = o.order_dttm
    UNION ALL
    SELECT if(side = 'buy', 3, 4), side || '_credit', transaction_id, sibling_id, transaction_dttm,
        round(if(side = 'buy', order_amt, order_value), 12)
    FROM sides JOIN settled USING (transaction_id) JOIN placed USING (order_id) WHERE sibling_id IS NOT NULL
),

-- The numbers and times in the feeds, and the feeds' valid rows.
number_cells AS (
    SELECT * FROM (
        SELECT 'order_feed' AS feed, feed_id, 'order_amt' AS column_name, order_amt AS raw_text FROM order_feed
        UNION SELECT 'order_feed', feed_id, 'price_rate', price_rate FROM order_feed
        UNION SELECT 'transfer_feed', feed_id, 'operation_amt', operation_amt FROM transfer_feed
    ) WHERE raw_text IS NOT NULL
),
numbers AS (
    SELECT DISTINCT raw_text, regexp_full_match(raw_text, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *') AS readable,
        if(readable, try_cast(trim(raw_text) AS DECIMAL(15, 12)), NULL) AS amount
    FROM number_cells
),
time_cells AS (
    SELECT * FROM (
        SELECT 'order_feed' AS feed, feed_id, 'order_dttm' AS column_name, order_dttm AS raw_text FROM order_feed
        UNION SELECT 'order_feed', feed_id, 'expiration_dttm', expiration_dttm FROM order_feed
        UNION SELECT 'transfer_feed', feed_id, 'operation_dttm', operation_dttm FROM transfer_feed
        UNION SELECT 'status_feed', feed_id, 'valid_from', valid_from FROM status_feed
        UNION SELECT 'status_feed', feed_id, 'valid_to', valid_to FROM status_feed
    ) WHERE raw_text IS NOT NULL
),
time_fields AS (
    SELECT DISTINCT raw_text, regexp_split_to_array(trim(raw_text), '[- :]') AS f,
        try_cast(if(length(f[1]) = 4, concat_ws('-', f[1], f[2], f[3]), concat_ws('-', f[3], f[2], f[1])) AS DATE) AS day,
        coalesce(try_cast(f[4] AS INTEGER), 0) AS h,
        coalesce(try_cast(f[5] AS INTEGER), 0) AS m,
        coalesce(try_cast(f[6] AS DECIMAL(8, 6)), 0) AS s,
        day::TIMESTAMP + to_seconds(h * 3600 + m * 60 + round(s)::INTEGER) AS rounded
    FROM time_cells
),
times AS (
    SELECT raw_text, CASE
        WHEN regexp_full_match(raw_text, ' *(\d\d?-\d\d?-\d{4}|\d{4}-\d\d?-\d\d?)( \d\d?:\d\d?:\d\d?(\.\d{1,6})?)? *')
            AND h < 24 AND m < 60 AND s < 60 AND year(day) > 0 AND year(rounded) < 10000
        THEN rounded END AS parsed
    FROM time_fields
),
valid_transfers AS (
    SELECT DISTINCT feed_id, account_id, operation_code, n.amount AS operation_amt, external_wallet_no,
        t.parsed AS operation_dttm
    FROM transfer_feed f JOIN numbers n ON n.raw_text = f.operation_amt JOIN times t ON t.raw_text = f.operation_dttm
    WHERE n.amount IS NOT NULL AND t.parsed IS NOT NULL AND length(external_wallet_no) <= 100
        AND operation_code IN ('REPLENISHMENT', 'WITHDRAWAL')
        AND (account_id IS NULL OR account_id IN (SELECT account_id FROM accounts))
),
valid_orders AS (
    SELECT DISTINCT feed_id, account_id, order_type_code, n.amount AS order_amt, order_currency_id,
        p.amount AS price_rate, t.parsed AS order_dttm, e.parsed AS expiration_dttm
    FROM order_feed f JOIN numbers n ON n.raw_text = f.order_amt JOIN numbers p ON p.raw_text = f.price_rate
    JOIN times t ON t.raw_text = f.order_dttm LEFT JOIN times e ON e.raw_text = f.expiration_dttm
    WHERE n.amount > 0 AND p.amount > 0 AND t.parsed IS NOT NULL AND order_type_code IN ('BUY', 'SELL')
        AND (f.expiration_dttm IS NULL OR e.parsed IS NOT NULL)
        AND (account_id IS NULL OR account_id IN (SELECT account_id FROM accounts))
        AND (order_currency_id IS NULL OR order_currency_id IN (SELECT currency_id FROM currencies))
),
valid_statuses AS (
    SELECT DISTINCT feed_id, client_id, verified_flg, frozen_flg, status_code, a.parsed AS valid_from, b.parsed AS valid_to
    FROM status_feed f JOIN times a ON a.raw_text = f.valid_from JOIN times b ON b.raw_text = f.valid_to
    WHERE a.parsed IS NOT NULL AND b.parsed IS NOT NULL AND verified_flg IS NOT NULL AND frozen_flg IS NOT NULL
        AND (client_id IS NULL OR client_id IN (SELECT client_id FROM traders))
        AND (status_code IS NULL OR status_code IN (SELECT status_code FROM fee_rates))
),

-- The masked form of every text that is ever shown masked.
masks AS (
    SELECT clear, if(
        length(clear) <= 4, repeat('*', length(clear)), rpad(left(clear, 2), (length(clear) - 2)::INTEGER, '*') || right(clear, 2)
    ) AS masked
    FROM (
        SELECT wallet_no AS clear FROM accounts
        UNION SELECT external_wallet_no FROM transfers
        UNION SELECT external_wallet_no FROM transfer_feed
        UNION SELECT unnest([phone_no, split_part(email, '@', 1), passport_series, passport_no]) FROM traders
    )
),
shared_accounts AS (
    SELECT account_id, full_name AS trader, currency_nm, currency_cd, masked AS wallet_no, balance_amt
    FROM accounts JOIN names USING (client_id) JOIN currencies USING (currency_id) JOIN masks ON clear = accounts.wallet_no
)
