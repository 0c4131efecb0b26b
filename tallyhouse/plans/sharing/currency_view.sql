SELECT currency_cd AS code, currency_nm AS name FROM currencies
