SELECT feed_id, trader, currency_cd, operation_code, operation_amt, wallet_no, masked AS external_wallet_no, operation_dttm
FROM valid_transfers t JOIN shared_accounts USING (account_id) JOIN masks ON clear = t.external_wallet_no
