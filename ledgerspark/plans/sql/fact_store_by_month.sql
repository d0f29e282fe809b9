SELECT 'gl_actuals' AS table_name, fiscal_month, COUNT(*) AS row_count FROM gl_actuals GROUP BY fiscal_month
UNION ALL
SELECT 'budget_lines' AS table_name, fiscal_month, COUNT(*) AS row_count FROM budget_lines GROUP BY fiscal_month
UNION ALL
SELECT 'cloud_costs' AS table_name, fiscal_month, COUNT(*) AS row_count FROM cloud_costs GROUP BY fiscal_month
UNION ALL
SELECT 'marketing_spend' AS table_name, fiscal_month, COUNT(*) AS row_count FROM marketing_spend GROUP BY fiscal_month
UNION ALL
SELECT 'kpi_values' AS table_name, fiscal_month, COUNT(*) AS row_count FROM kpi_values GROUP BY fiscal_month
UNION ALL
SELECT 'kpi_targets' AS table_name, fiscal_month, COUNT(*) AS row_count FROM kpi_targets GROUP BY fiscal_month
