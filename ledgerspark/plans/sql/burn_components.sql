WITH bounds AS (
    SELECT as_of,
           CAST(as_of - INTERVAL 3 MONTH AS DATE) AS lo,
           strftime(as_of - INTERVAL 3 MONTH, '%Y-%m') AS first_month,
           strftime(as_of, '%Y-%m') AS last_month
    FROM (SELECT MAX(date) AS as_of FROM cash_balances)
),
ledger AS (
    SELECT COALESCE(SUM(amount_base), 0) AS v FROM gl_actuals
    WHERE account_id IN (SELECT account_id FROM accounts WHERE account_type = 'Opex')
      AND fiscal_month BETWEEN (SELECT first_month FROM bounds) AND (SELECT last_month FROM bounds)
),
payroll AS (
    SELECT COALESCE(SUM(gross_pay), 0) + COALESCE(SUM(taxes), 0)
         + COALESCE(SUM(benefits), 0) + COALESCE(SUM(contractor_cost), 0) AS v
    FROM payroll_runs
    WHERE pay_date BETWEEN (SELECT lo FROM bounds) AND (SELECT as_of FROM bounds)
),
cloud AS (
    SELECT COALESCE(SUM(amount), 0) AS v FROM cloud_costs
    WHERE fiscal_month BETWEEN (SELECT first_month FROM bounds) AND (SELECT last_month FROM bounds)
),
marketing AS (
    SELECT COALESCE(SUM(amount), 0) AS v FROM marketing_spend
    WHERE fiscal_month BETWEEN (SELECT first_month FROM bounds) AND (SELECT last_month FROM bounds)
)
SELECT CAST((SELECT v FROM ledger) AS DOUBLE) / 3 AS ledger_opex,
       CAST((SELECT v FROM payroll) AS DOUBLE) / 3 AS payroll,
       CAST((SELECT v FROM cloud) AS DOUBLE) / 3 AS cloud,
       CAST((SELECT v FROM marketing) AS DOUBLE) / 3 AS marketing,
       CAST((SELECT v FROM ledger) + (SELECT v FROM payroll) + (SELECT v FROM cloud) + (SELECT v FROM marketing) AS DOUBLE) / 3
         AS monthly_burn
