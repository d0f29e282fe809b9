WITH lines AS (
    SELECT fiscal_month, upper(trim(currency_code, E' \t\r\n')) AS currency, amount_base, amount_local
    FROM gl_actuals
    WHERE (account_id IN (SELECT account_id FROM accounts WHERE account_type = 'Opex') OR NOT EXISTS (SELECT 1 FROM accounts))
      AND regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
      AND amount_base IS NOT NULL AND amount_local IS NOT NULL
),
months AS (
    SELECT fiscal_month, currency, SUM(amount_base) AS amount, SUM(amount_local) AS local,
           strftime(CAST(fiscal_month || '-01' AS DATE) + INTERVAL 12 MONTH, '%Y-%m') AS next_year
    FROM lines
    WHERE currency <> ''
    GROUP BY 1, 2
),
rates AS (
    SELECT *, CAST(amount AS DOUBLE) / CAST(local AS DOUBLE) AS rate FROM months WHERE local <> 0
)
SELECT t.fiscal_month, t.currency, CAST(t.amount AS DOUBLE) AS amount, CAST(p.amount AS DOUBLE) AS prior_amount,
       CAST(t.local AS DOUBLE) * (t.rate - p.rate) AS currency_effect,
       CAST(t.local - p.local AS DOUBLE) * p.rate AS real_change
FROM rates t JOIN rates p ON p.next_year = t.fiscal_month AND p.currency = t.currency
