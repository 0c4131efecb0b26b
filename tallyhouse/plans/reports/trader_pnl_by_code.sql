SELECT client_id, full_name AS name,
    sum(profit) FILTER (currency_cd = 'btc') AS btc, sum(profit) FILTER (currency_cd = 'bch') AS bch,
    sum(profit) FILTER (currency_cd = 'eth') AS eth, sum(profit) FILTER (currency_cd = 'ltc') AS ltc
FROM account_profits GROUP BY 1, 2
