WITH lines AS (
    SELECT fiscal_month, account_id, dept_id, project_id, currency_code, amount_local, amount_base
    FROM gl_actuals
    WHERE fiscal_month BETWEEN '2024-01' AND '2024-06'
    UNION ALL
    SELECT fiscal_month, account_id, dept_id, project_id, currency_code, amount_local, amount_base
    FROM budget_lines
    WHERE version = 'BUDGET_2024' AND fiscal_month > '2024-06'
)
SELECT fiscal_month, account_id, dept_id, project_id, currency_code,
       CAST(COALESCE(SUM(amount_local), 0) AS DECIMAL(18, 2)) AS amount_local,
       CAST(COALESCE(SUM(amount_base), 0) AS DECIMAL(18, 2)) AS amount_base,
       'OUTLOOK_2024_06' AS version
FROM lines
WHERE regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY ALL
