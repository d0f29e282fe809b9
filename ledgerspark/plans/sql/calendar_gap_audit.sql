SELECT 'gl_actuals' AS table_name, fiscal_month, COUNT(*) AS row_count, CAST(COALESCE(SUM(amount_base), 0) AS DOUBLE) AS amount_total
FROM gl_actuals
WHERE fiscal_month IS NOT NULL AND fiscal_month NOT IN (SELECT fiscal_month FROM fiscal_days WHERE fiscal_month IS NOT NULL)
GROUP BY fiscal_month
UNION ALL
SELECT 'budget_lines' AS table_name, fiscal_month, COUNT(*) AS row_count, CAST(COALESCE(SUM(amount_base), 0) AS DOUBLE) AS amount_total
FROM budget_lines
WHERE fiscal_month IS NOT NULL AND fiscal_month NOT IN (SELECT fiscal_month FROM fiscal_days WHERE fiscal_month IS NOT NULL)
GROUP BY fiscal_month
UNION ALL
SELECT 'cloud_costs' AS table_name, fiscal_month, COUNT(*) AS row_count, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount_total
FROM cloud_costs
WHERE fiscal_month IS NOT NULL AND fiscal_month NOT IN (SELECT fiscal_month FROM fiscal_days WHERE fiscal_month IS NOT NULL)
GROUP BY fiscal_month
UNION ALL
SELECT 'marketing_spend' AS table_name, fiscal_month, COUNT(*) AS row_count, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount_total
FROM marketing_spend
WHERE fiscal_month IS NOT NULL AND fiscal_month NOT IN (SELECT fiscal_month FROM fiscal_days WHERE fiscal_month IS NOT NULL)
GROUP BY fiscal_month
UNION ALL
SELECT 'kpi_values' AS table_name, fiscal_month, COUNT(*) AS row_count, CAST(COALESCE(SUM(value), 0) AS DOUBLE) AS amount_total
FROM kpi_values
WHERE fiscal_month IS NOT NULL AND fiscal_month NOT IN (SELECT fiscal_month FROM fiscal_days WHERE fiscal_month IS NOT NULL)
GROUP BY fiscal_month
UNION ALL
SELECT 'kpi_targets' AS table_name, fiscal_month, COUNT(*) AS row_count, CAST(COALESCE(SUM(target_value), 0) AS DOUBLE) AS amount_total
FROM kpi_targets
WHERE fiscal_month IS NOT NULL AND fiscal_month NOT IN (SELECT fiscal_month FROM fiscal_days WHERE fiscal_month IS NOT NULL)
GROUP BY fiscal_month
