SELECT DISTINCT fiscal_month
FROM fiscal_days
WHERE fiscal_month IS NOT NULL
ORDER BY fiscal_month
