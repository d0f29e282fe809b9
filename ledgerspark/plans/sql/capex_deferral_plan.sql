WITH RECURSIVE bounds AS (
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
),
start AS (
    SELECT (SELECT as_of FROM bounds) AS as_of,
           (SELECT COALESCE(SUM(ending_cash), 0) FROM cash_balances
             WHERE date = (SELECT as_of FROM bounds)) AS cash0,
           (SELECT v FROM ledger) + (SELECT v FROM payroll) + (SELECT v FROM cloud) + (SELECT v FROM marketing) AS total
),
delays(delay_days) AS (VALUES (0)),
capex AS (
    SELECT d.delay_days,
           CASE WHEN d.delay_days > 0
                THEN strftime(CAST(c.planned_month || '-01' AS DATE) + to_days(d.delay_days), '%Y-%m')
                ELSE c.planned_month END AS month,
           SUM(c.planned_amount) AS capex
    FROM capex_plan c, delays d
    WHERE c.planned_month IS NOT NULL AND c.planned_amount IS NOT NULL
    GROUP BY 1, 2
),
proj(delay_days, n, month, capex, cum, thrice) AS (
    SELECT d.delay_days, 1,
           strftime(date_trunc('month', s.as_of) + INTERVAL 1 MONTH, '%Y-%m'),
           COALESCE(cx.capex, 0),
           COALESCE(cx.capex, 0),
           3 * (s.cash0 - COALESCE(cx.capex, 0)) - s.total
    FROM start s CROSS JOIN delays d
    LEFT JOIN capex cx ON cx.delay_days = d.delay_days
                      AND cx.month = strftime(date_trunc('month', s.as_of) + INTERVAL 1 MONTH, '%Y-%m')
    WHERE s.as_of IS NOT NULL AND s.total <> 0
    UNION ALL
    SELECT p.delay_days, p.n + 1,
           strftime(date_trunc('month', s.as_of) + to_months(p.n + 1), '%Y-%m'),
           COALESCE(cx.capex, 0),
           p.cum + COALESCE(cx.capex, 0),
           3 * (s.cash0 - p.cum - COALESCE(cx.capex, 0)) - (p.n + 1) * s.total
    FROM proj p CROSS JOIN start s
    LEFT JOIN capex cx ON cx.delay_days = p.delay_days
                      AND cx.month = strftime(date_trunc('month', s.as_of) + to_months(p.n + 1), '%Y-%m')
    WHERE p.n < 60 AND p.thrice > 0
),
projection AS (
    SELECT p.delay_days, p.n, p.month,
           round(CAST(p.thrice AS DOUBLE) / 3, 2) AS cash,
           round(CAST(s.total AS DOUBLE) / 3, 2) AS burn,
           CAST(p.capex AS DOUBLE) AS capex,
           round(CAST(s.total + 3 * p.capex AS DOUBLE) / 3, 2) AS total_outflow
    FROM proj p CROSS JOIN start s
),
projects AS (
    SELECT project_id, CAST(SUM(planned_amount) AS DECIMAL(38, 2)) AS "deferrable"
    FROM capex_plan
    WHERE can_delay AND project_id IS NOT NULL AND planned_month IN (SELECT month FROM projection)
    GROUP BY project_id
    HAVING SUM(planned_amount) > 0
),
ranked AS (
    SELECT project_id, "deferrable", row_number() OVER largest_first AS priority,
           CAST((SELECT arg_max(cash, n) FROM projection) AS DECIMAL(30, 2)) + SUM("deferrable") OVER largest_first AS cash_after
    FROM projects
    WINDOW largest_first AS (ORDER BY "deferrable" DESC, project_id)
)
SELECT project_id, priority, CAST("deferrable" AS DOUBLE) AS "deferrable", CAST(cash_after AS DOUBLE) AS cash_after,
       cash_after - "deferrable" <= 0 AS postpone
FROM ranked
