SELECT as_of,
       CAST(as_of - INTERVAL 3 MONTH AS DATE) AS window_start,
       strftime(as_of - INTERVAL 3 MONTH, '%Y-%m') AS first_month,
       strftime(as_of, '%Y-%m') AS last_month
FROM (SELECT MAX(date) AS as_of FROM cash_balances)
WHERE as_of IS NOT NULL
