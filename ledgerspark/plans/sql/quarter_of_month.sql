SELECT fiscal_month AS month, fiscal_quarter
FROM (
    SELECT fiscal_month, fiscal_quarter,
           row_number() OVER (ORDER BY date) AS rn
    FROM fiscal_days
    WHERE fiscal_month = '2024-05' AND date IS NOT NULL
)
WHERE rn = 1
