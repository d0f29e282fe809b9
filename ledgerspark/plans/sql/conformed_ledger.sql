WITH parts AS (
    SELECT *,
           regexp_extract(trim(fiscal_month, E' \t\r\n'), '^([0-9]{4})([0-9]{2}|[-/][0-9]{1,2})$', 1) AS year,
           lpad(ltrim(regexp_extract(trim(fiscal_month, E' \t\r\n'), '^([0-9]{4})([0-9]{2}|[-/][0-9]{1,2})$', 2), '-/'), 2, '0') AS month
    FROM gl_actuals
),
repaired AS (
    SELECT CASE WHEN year <> '' AND month BETWEEN '01' AND '12' THEN year || '-' || month ELSE fiscal_month END AS fiscal_month,
           account_id, dept_id, project_id,
           nullif(upper(trim(currency_code, E' \t\r\n')), '') AS currency_code,
           amount_local, amount_base, posted_at,
           COALESCE(year <> '' AND month BETWEEN '01' AND '12', FALSE) AS has_month
    FROM parts
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fiscal_month, account_id, dept_id, project_id, currency_code,
                                              amount_local, amount_base, posted_at) AS copy
    FROM repaired
)
SELECT fiscal_month, account_id, dept_id, project_id, currency_code, amount_local, amount_base, posted_at,
       CASE WHEN NOT has_month THEN 'month'
            WHEN account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts) THEN 'account'
            WHEN dept_id IS NULL OR dept_id NOT IN (SELECT dept_id FROM departments) THEN 'department'
            WHEN copy > 1 THEN 'repeat' END AS reject_reason
FROM numbered
