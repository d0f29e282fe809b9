SELECT DISTINCT fiscal_quarter
FROM fiscal_days
WHERE fiscal_quarter IS NOT NULL
ORDER BY fiscal_quarter
