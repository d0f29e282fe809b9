WITH cal AS (
    SELECT fiscal_month, fiscal_quarter
    FROM (SELECT fiscal_month, fiscal_quarter,
                 row_number() OVER (PARTITION BY fiscal_month ORDER BY date) AS rn
          FROM fiscal_days WHERE fiscal_month IS NOT NULL AND date IS NOT NULL)
    WHERE rn = 1
),
quarters AS (SELECT DISTINCT fiscal_quarter FROM fiscal_days WHERE fiscal_quarter IS NOT NULL),
versions AS (SELECT DISTINCT version FROM budget_lines WHERE version IS NOT NULL),
pairs AS (SELECT fiscal_quarter, version FROM quarters CROSS JOIN versions),
a AS (
    SELECT c.fiscal_quarter, g.dept_id, g.account_id, COALESCE(SUM(g.amount_base), 0) AS actual
    FROM gl_actuals g JOIN cal c ON c.fiscal_month = g.fiscal_month
    WHERE g.dept_id IS NOT NULL AND g.account_id IS NOT NULL
    GROUP BY c.fiscal_quarter, g.dept_id, g.account_id
),
av AS (SELECT p.version, a.* FROM a JOIN pairs p ON p.fiscal_quarter = a.fiscal_quarter),
b AS (
    SELECT c.fiscal_quarter, bl.version, bl.dept_id, bl.account_id, COALESCE(SUM(bl.amount_base), 0) AS budget
    FROM budget_lines bl JOIN cal c ON c.fiscal_month = bl.fiscal_month
    WHERE bl.version IS NOT NULL AND bl.dept_id IS NOT NULL AND bl.account_id IS NOT NULL
    GROUP BY c.fiscal_quarter, bl.version, bl.dept_id, bl.account_id
),
j AS (
    SELECT COALESCE(av.fiscal_quarter, b.fiscal_quarter) AS fiscal_quarter,
           COALESCE(av.version, b.version) AS version,
           COALESCE(av.dept_id, b.dept_id) AS dept_id,
           COALESCE(av.account_id, b.account_id) AS account_id,
           COALESCE(av.actual, 0) AS actual,
           COALESCE(b.budget, 0) AS budget
    FROM av FULL OUTER JOIN b
      ON av.fiscal_quarter = b.fiscal_quarter AND av.version = b.version
     AND av.dept_id = b.dept_id AND av.account_id = b.account_id
),
d AS (SELECT DISTINCT dept_id, dept_name, function, cost_center FROM departments),
ac AS (SELECT DISTINCT account_id, account_name, account_type, rollup_group FROM accounts)
SELECT j.fiscal_quarter, j.version, j.dept_id, j.account_id,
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
