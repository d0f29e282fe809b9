WITH opex AS (
    SELECT g.dept_id, g.fiscal_month, g.amount_base
    FROM gl_actuals g
    WHERE g.account_id IN (SELECT account_id FROM accounts WHERE account_type = 'Opex')
       OR NOT EXISTS (SELECT 1 FROM accounts)
),
functions AS (SELECT DISTINCT dept_id, function FROM departments WHERE dept_id IS NOT NULL),
labelled AS (
    SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM departments) THEN 'Unknown' ELSE f.function END AS function,
           o.fiscal_month, o.amount_base
    FROM opex o LEFT JOIN functions f ON f.dept_id = o.dept_id
),
monthly AS (
    SELECT function, fiscal_month, COALESCE(SUM(amount_base), 0) AS amount
    FROM labelled
    WHERE function IS NOT NULL AND fiscal_month IS NOT NULL
    GROUP BY function, fiscal_month
)
SELECT function,
       CAST(SUM(amount) AS DOUBLE) AS total_burn,
       CAST(COUNT(*) AS BIGINT) AS month_count,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_monthly_burn
FROM monthly
GROUP BY function
ORDER BY total_burn DESC, function
