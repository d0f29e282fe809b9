SELECT date AS as_of,
       CAST(COALESCE(SUM(ending_cash), 0) AS DOUBLE) AS current_cash,
       COUNT(DISTINCT bank_account_id) AS accounts_reporting
FROM cash_balances
WHERE date = (SELECT MAX(date) FROM cash_balances)
GROUP BY date
