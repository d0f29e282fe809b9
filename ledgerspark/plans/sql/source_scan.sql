SELECT 'accounts' AS table_name, TRUE AS present, COUNT(*) AS row_count, 4 AS column_count FROM accounts
UNION ALL
SELECT 'departments' AS table_name, TRUE AS present, COUNT(*) AS row_count, 6 AS column_count FROM departments
UNION ALL
SELECT 'fiscal_days' AS table_name, TRUE AS present, COUNT(*) AS row_count, 5 AS column_count FROM fiscal_days
UNION ALL
SELECT 'gl_actuals' AS table_name, TRUE AS present, COUNT(*) AS row_count, 8 AS column_count FROM gl_actuals
UNION ALL
SELECT 'budget_lines' AS table_name, TRUE AS present, COUNT(*) AS row_count, 8 AS column_count FROM budget_lines
UNION ALL
SELECT 'cash_balances' AS table_name, TRUE AS present, COUNT(*) AS row_count, 5 AS column_count FROM cash_balances
UNION ALL
SELECT 'payroll_runs' AS table_name, TRUE AS present, COUNT(*) AS row_count, 9 AS column_count FROM payroll_runs
UNION ALL
SELECT 'capex_plan' AS table_name, TRUE AS present, COUNT(*) AS row_count, 8 AS column_count FROM capex_plan
UNION ALL
SELECT 'cloud_costs' AS table_name, TRUE AS present, COUNT(*) AS row_count, 7 AS column_count FROM cloud_costs
UNION ALL
SELECT 'marketing_spend' AS table_name, TRUE AS present, COUNT(*) AS row_count, 6 AS column_count FROM marketing_spend
UNION ALL
SELECT 'kpi_values' AS table_name, TRUE AS present, COUNT(*) AS row_count, 4 AS column_count FROM kpi_values
UNION ALL
SELECT 'kpi_targets' AS table_name, TRUE AS present, COUNT(*) AS row_count, 4 AS column_count FROM kpi_targets
