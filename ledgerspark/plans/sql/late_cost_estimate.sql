WITH lines AS (
    SELECT fiscal_month, COALESCE(amount_base, 0) AS amount,
           greatest(0, datediff('month', CAST(fiscal_month || '-01' AS DATE), CAST(posted_at AT TIME ZONE 'UTC' AS DATE))) AS age,
           datediff('month', CAST(fiscal_month || '-01' AS DATE), DATE '2026-07-01') AS known
    FROM gl_actuals
    WHERE (account_id IN (SELECT account_id FROM accounts WHERE account_type = 'Opex') OR NOT EXISTS (SELECT 1 FROM accounts))
      AND regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND fiscal_month <= '2026-07'
),
ages AS (SELECT fiscal_month, known, age, SUM(amount) AS amount FROM lines GROUP BY 1, 2, 3),
steps AS (SELECT unnest(range(0, (SELECT MAX(known) FROM ages))) AS k),
growth AS (
    SELECT k, COALESCE(CAST(SUM(amount) FILTER (WHERE age <= k + 1) AS DOUBLE)
                       / NULLIF(CAST(SUM(amount) FILTER (WHERE age <= k) AS DOUBLE), 0), 1) AS factor
    FROM steps JOIN ages ON known > k
    GROUP BY k
)
SELECT fiscal_month,
       CAST(COALESCE(SUM(amount) FILTER (WHERE age <= known), 0) AS DOUBLE) AS booked,
       CAST(COALESCE(SUM(amount) FILTER (WHERE age <= known), 0) AS DOUBLE)
           * COALESCE((SELECT product(factor) FROM growth WHERE k >= known), 1) AS expected,
       CAST(COALESCE(SUM(amount) FILTER (WHERE age > known), 0) AS DOUBLE) AS booked_later
FROM ages
GROUP BY fiscal_month, known
