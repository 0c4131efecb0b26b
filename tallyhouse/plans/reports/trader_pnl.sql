SELECT client_id, full_name AS name, profits[2] AS btc, profits[1] AS bch, profits[3] AS eth, profits[4] AS ltc
FROM (SELECT client_id, full_name, list(profit ORDER BY currency_cd, account_id) AS profits FROM account_profits GROUP BY 1, 2)
