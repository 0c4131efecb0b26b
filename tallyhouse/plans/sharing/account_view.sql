SELECT trader, currency_nm, wallet_no, balance_amt FROM shared_accounts
