SELECT trader, currency_cd, operation_code, operation_amt, wallet_no, masked AS external_wallet_no, operation_dttm
FROM transfers JOIN shared_accounts USING (account_id) JOIN masks ON clear = transfers.external_wallet_no
