WITH calendar AS (
    SELECT fiscal_month, arg_min_null(fiscal_year, date) AS fiscal_year
    FROM fiscal_days
    WHERE fiscal_month IS NOT NULL
    GROUP BY fiscal_month
),
typed AS (
    SELECT g.fiscal_month, c.fiscal_year, COALESCE(g.amount_base, 0) AS amount,
           COALESCE((SELECT MIN(account_type) FROM accounts a WHERE a.account_id = g.account_id
                      AND account_type IN ('Revenue', 'COGS', 'Opex', 'Other')), 'Unclassified') AS line
    FROM gl_actuals g
    JOIN calendar c ON c.fiscal_month = g.fiscal_month
),
months AS (
    SELECT fiscal_month, fiscal_year,
           COALESCE(SUM(amount) FILTER (WHERE line = 'Revenue'), 0) AS revenue,
           COALESCE(SUM(amount) FILTER (WHERE line = 'COGS'), 0) AS cogs,
           COALESCE(SUM(amount) FILTER (WHERE line = 'Opex'), 0) AS opex,
           COALESCE(SUM(amount) FILTER (WHERE line = 'Other'), 0) AS other,
           COALESCE(SUM(amount) FILTER (WHERE line = 'Unclassified'), 0) AS unclassified
    FROM typed
    GROUP BY ALL
),
lines AS (
    SELECT fiscal_month, fiscal_year, 'Revenue' AS line, revenue AS amount FROM months
    UNION ALL SELECT fiscal_month, fiscal_year, 'COGS', cogs FROM months
    UNION ALL SELECT fiscal_month, fiscal_year, 'Opex', opex FROM months
    UNION ALL SELECT fiscal_month, fiscal_year, 'Other', other FROM months
    UNION ALL SELECT fiscal_month, fiscal_year, 'Unclassified', unclassified FROM months
    UNION ALL SELECT fiscal_month, fiscal_year, 'Gross profit', revenue - cogs FROM months
    UNION ALL SELECT fiscal_month, fiscal_year, 'Operating income', revenue - cogs - opex FROM months
)
SELECT l.fiscal_month, l.line, CAST(l.amount AS DOUBLE) AS amount,
       CAST((SELECT SUM(e.amount) FROM lines e
              WHERE e.line = l.line AND e.fiscal_year = l.fiscal_year AND e.fiscal_month <= l.fiscal_month) AS DOUBLE) AS year_to_date,
       CAST((SELECT SUM(e.amount) FROM lines e
              WHERE e.line = l.line
                AND e.fiscal_month = CAST(CAST(l.fiscal_month[:4] AS INTEGER) - 1 AS VARCHAR) || l.fiscal_month[5:]) AS DOUBLE) AS prior_year
FROM lines l
