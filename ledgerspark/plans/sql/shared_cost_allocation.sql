WITH own AS (
    SELECT fiscal_month, dept_id, COALESCE(SUM(amount_base), 0) AS own
    FROM gl_actuals
    WHERE fiscal_month IS NOT NULL AND dept_id IS NOT NULL
      AND account_id IN (SELECT account_id FROM accounts WHERE account_type = 'Opex')
    GROUP BY ALL
),
weights AS (
    SELECT strftime(pay_date, '%Y-%m') AS fiscal_month, dept_id, SUM(gross_pay) AS weight
    FROM payroll_runs
    WHERE pay_date IS NOT NULL AND dept_id <> 7100
    GROUP BY ALL
    HAVING SUM(gross_pay) > 0
),
moved AS (
    SELECT o.fiscal_month, SUM(o.own) AS pool, (SELECT SUM(w.weight) FROM weights w WHERE w.fiscal_month = o.fiscal_month) AS weight
    FROM own o
    WHERE o.dept_id = 7100 AND o.fiscal_month IN (SELECT fiscal_month FROM weights)
    GROUP BY o.fiscal_month
),
keys AS (
    SELECT fiscal_month, dept_id FROM own
    UNION
    SELECT fiscal_month, dept_id FROM weights WHERE fiscal_month IN (SELECT fiscal_month FROM moved)
),
costs AS (
    SELECT k.fiscal_month, k.dept_id,
           CAST(COALESCE(o.own, 0) AS DOUBLE) AS own_cost,
           COALESCE(CAST(m.pool AS DOUBLE) * CAST(w.weight AS DOUBLE) / CAST(m.weight AS DOUBLE), 0) AS received,
           CASE WHEN k.dept_id = 7100 AND m.pool IS NOT NULL THEN CAST(o.own AS DOUBLE) ELSE 0 END AS charged_out
    FROM keys k
    LEFT JOIN own o USING (fiscal_month, dept_id)
    LEFT JOIN weights w USING (fiscal_month, dept_id)
    LEFT JOIN moved m USING (fiscal_month)
)
SELECT fiscal_month, dept_id, (SELECT MIN(function) FROM departments d WHERE d.dept_id = costs.dept_id) AS function,
       own_cost, received, charged_out, own_cost + received - charged_out AS full_cost
FROM costs
