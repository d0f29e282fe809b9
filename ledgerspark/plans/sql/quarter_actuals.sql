WITH cal AS (
    SELECT fiscal_month, fiscal_quarter
    FROM (SELECT fiscal_month, fiscal_quarter,
                 row_number() OVER (PARTITION BY fiscal_month ORDER BY date) AS rn
          FROM fiscal_days WHERE fiscal_month IS NOT NULL AND date IS NOT NULL)
    WHERE rn = 1
)
SELECT dept_id, account_id, CAST(COALESCE(SUM(amount_base), 0) AS DOUBLE) AS actual
FROM gl_actuals
WHERE fiscal_month IN (SELECT fiscal_month FROM cal WHERE fiscal_quarter = 'Q1')
  AND dept_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY dept_id, account_id
