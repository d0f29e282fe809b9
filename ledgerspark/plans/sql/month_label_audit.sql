SELECT 'gl_actuals' AS table_name, 'fiscal_month' AS column_name, fiscal_month AS label, COUNT(*) AS row_count
FROM gl_actuals
WHERE fiscal_month IS NOT NULL AND NOT regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY fiscal_month
UNION ALL
SELECT 'budget_lines' AS table_name, 'fiscal_month' AS column_name, fiscal_month AS label, COUNT(*) AS row_count
FROM budget_lines
WHERE fiscal_month IS NOT NULL AND NOT regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY fiscal_month
UNION ALL
SELECT 'cloud_costs' AS table_name, 'fiscal_month' AS column_name, fiscal_month AS label, COUNT(*) AS row_count
FROM cloud_costs
WHERE fiscal_month IS NOT NULL AND NOT regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY fiscal_month
UNION ALL
SELECT 'marketing_spend' AS table_name, 'fiscal_month' AS column_name, fiscal_month AS label, COUNT(*) AS row_count
FROM marketing_spend
WHERE fiscal_month IS NOT NULL AND NOT regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY fiscal_month
UNION ALL
SELECT 'kpi_values' AS table_name, 'fiscal_month' AS column_name, fiscal_month AS label, COUNT(*) AS row_count
FROM kpi_values
WHERE fiscal_month IS NOT NULL AND NOT regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY fiscal_month
UNION ALL
SELECT 'kpi_targets' AS table_name, 'fiscal_month' AS column_name, fiscal_month AS label, COUNT(*) AS row_count
FROM kpi_targets
WHERE fiscal_month IS NOT NULL AND NOT regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY fiscal_month
UNION ALL
SELECT 'capex_plan' AS table_name, 'planned_month' AS column_name, planned_month AS label, COUNT(*) AS row_count
FROM capex_plan
WHERE planned_month IS NOT NULL AND NOT regexp_full_match(planned_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY planned_month
