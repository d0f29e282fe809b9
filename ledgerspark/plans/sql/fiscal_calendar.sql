SELECT fiscal_month, fiscal_quarter
FROM (
    SELECT fiscal_month, fiscal_quarter,
           row_number() OVER (PARTITION BY fiscal_month ORDER BY date) AS rn
    FROM fiscal_days
    WHERE fiscal_month IS NOT NULL AND date IS NOT NULL
)
WHERE rn = 1
