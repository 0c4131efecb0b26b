SELECT country_cd, currency_cd, count(DISTINCT client_id) AS client_count, count(*) AS account_count,
    sum(balance_amt) AS free_amt, sum(frozen_balance_amt) AS frozen_amt,
    sum(if(client_id IN (FROM good_standing), 0, balance_amt + frozen_balance_amt)) AS restricted_amt
FROM accounts JOIN traders USING (client_id) JOIN currencies USING (currency_id)
GROUP BY 1, 2
