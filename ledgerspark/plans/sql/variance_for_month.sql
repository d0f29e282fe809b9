WITH cal AS (
    SELECT fiscal_month, fiscal_quarter
    FROM (SELECT fiscal_month, fiscal_quarter,
                 row_number() OVER (PARTITION BY fiscal_month ORDER BY date) AS rn
          FROM fiscal_days WHERE fiscal_month IS NOT NULL AND date IS NOT NULL)
    WHERE rn = 1
),
months AS (SELECT fiscal_month FROM cal WHERE fiscal_quarter = (SELECT fiscal_quarter FROM cal WHERE fiscal_month = '2024-05')),
a AS (
    SELECT dept_id, account_id, COALESCE(SUM(amount_base), 0) AS actual
    FROM gl_actuals
    WHERE fiscal_month IN (SELECT fiscal_month FROM months)
      AND dept_id IS NOT NULL AND account_id IS NOT NULL
    GROUP BY dept_id, account_id
),
b AS (
    SELECT dept_id, account_id, COALESCE(SUM(amount_base), 0) AS budget
    FROM budget_lines
    WHERE version = 'BUDGET_2024'
      AND fiscal_month IN (SELECT fiscal_month FROM months)
      AND dept_id IS NOT NULL AND account_id IS NOT NULL
    GROUP BY dept_id, account_id
),
j AS (
    SELECT COALESCE(a.dept_id, b.dept_id) AS dept_id,
           COALESCE(a.account_id, b.account_id) AS account_id,
           COALESCE(a.actual, 0) AS actual,
           COALESCE(b.budget, 0) AS budget
    FROM a FULL OUTER JOIN b ON a.dept_id = b.dept_id AND a.account_id = b.account_id
),
d AS (SELECT DISTINCT dept_id, dept_name, function, cost_center FROM departments),
ac AS (SELECT DISTINCT account_id, account_name, account_type, rollup_group FROM accounts)
SELECT j.dept_id, j.account_id,
       CAST(j.actual AS DOUBLE) AS actual,
       CAST(j.budget AS DOUBLE) AS budget,
       COALESCE(d.dept_name, '') AS dept_name,
       COALESCE(d.function, '') AS function,
       COALESCE(d.cost_center, '') AS cost_center,
       COALESCE(ac.account_name, '') AS account_name,
       COALESCE(ac.account_type, '') AS account_type,
       COALESCE(ac.rollup_group, '') AS rollup_group,
       CAST(j.actual - j.budget AS DOUBLE) AS variance,
       CAST(j.actual - j.budget AS DOUBLE)
         / CASE WHEN CAST(j.budget AS DOUBLE) = 0 THEN 1.0 ELSE CAST(j.budget AS DOUBLE) END * 100 AS variance_pct
FROM j
LEFT JOIN d ON d.dept_id = j.dept_id
LEFT JOIN ac ON ac.account_id = j.account_id
WHERE EXISTS (SELECT 1 FROM gl_actuals)
  AND EXISTS (SELECT 1 FROM budget_lines)
  AND EXISTS (SELECT 1 FROM fiscal_days)
ORDER BY j.dept_id, j.account_id
