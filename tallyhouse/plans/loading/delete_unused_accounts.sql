SELECT * FROM accounts a
WHERE balance_amt != 0 OR frozen_balance_amt != 0
    OR EXISTS (FROM transfers WHERE account_id = a.account_id)
    OR EXISTS (FROM spot_orders WHERE account_id = a.account_id)
