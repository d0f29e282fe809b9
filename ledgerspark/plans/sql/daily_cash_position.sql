SELECT date,
       CAST(COALESCE(SUM(ending_cash), 0) AS DOUBLE) AS total_ending_cash,
       CAST(COALESCE(SUM(cash_in), 0) AS DOUBLE) AS total_cash_in,
       CAST(COALESCE(SUM(cash_out), 0) AS DOUBLE) AS total_cash_out,
       COUNT(DISTINCT bank_account_id) AS accounts_reporting
FROM cash_balances
WHERE date IS NOT NULL
GROUP BY date
