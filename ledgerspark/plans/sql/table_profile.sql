SELECT 'accounts' AS table_name, 'dimension' AS kind, COUNT(*) AS row_count, 4 AS column_count,
       'account_id, account_name, account_type, rollup_group' AS column_names, COUNT(*) = 0 AS is_empty
FROM accounts
UNION ALL
SELECT 'departments' AS table_name, 'dimension' AS kind, COUNT(*) AS row_count, 6 AS column_count,
       'org_id, dept_id, dept_name, cost_center, vp, function' AS column_names, COUNT(*) = 0 AS is_empty
FROM departments
UNION ALL
SELECT 'fiscal_days' AS table_name, 'dimension' AS kind, COUNT(*) AS row_count, 5 AS column_count,
       'date, fiscal_month, fiscal_quarter, fiscal_year, is_month_end' AS column_names, COUNT(*) = 0 AS is_empty
FROM fiscal_days
UNION ALL
SELECT 'gl_actuals' AS table_name, 'fact' AS kind, COUNT(*) AS row_count, 8 AS column_count,
       'fiscal_month, account_id, dept_id, project_id, currency_code, amount_local, amount_base, posted_at' AS column_names, COUNT(*) = 0 AS is_empty
FROM gl_actuals
UNION ALL
SELECT 'budget_lines' AS table_name, 'fact' AS kind, COUNT(*) AS row_count, 8 AS column_count,
       'fiscal_month, account_id, dept_id, project_id, currency_code, amount_local, amount_base, version' AS column_names, COUNT(*) = 0 AS is_empty
FROM budget_lines
UNION ALL
SELECT 'cash_balances' AS table_name, 'fact' AS kind, COUNT(*) AS row_count, 5 AS column_count,
       'date, bank_account_id, cash_in, cash_out, ending_cash' AS column_names, COUNT(*) = 0 AS is_empty
FROM cash_balances
UNION ALL
SELECT 'payroll_runs' AS table_name, 'fact' AS kind, COUNT(*) AS row_count, 9 AS column_count,
       'period_start, period_end, pay_date, dept_id, gross_pay, taxes, benefits, contractor_cost, capitalized_labor' AS column_names, COUNT(*) = 0 AS is_empty
FROM payroll_runs
UNION ALL
SELECT 'capex_plan' AS table_name, 'fact' AS kind, COUNT(*) AS row_count, 8 AS column_count,
       'project_id, dept_id, asset_class, planned_month, planned_amount, status, can_delay, delay_sensitivity_days' AS column_names, COUNT(*) = 0 AS is_empty
FROM capex_plan
UNION ALL
SELECT 'cloud_costs' AS table_name, 'fact' AS kind, COUNT(*) AS row_count, 7 AS column_count,
       'fiscal_month, provider, service, env, dept_id, project_id, amount' AS column_names, COUNT(*) = 0 AS is_empty
FROM cloud_costs
UNION ALL
SELECT 'marketing_spend' AS table_name, 'fact' AS kind, COUNT(*) AS row_count, 6 AS column_count,
       'fiscal_month, dept_id, account_id, campaign_id, channel, amount' AS column_names, COUNT(*) = 0 AS is_empty
FROM marketing_spend
UNION ALL
SELECT 'kpi_values' AS table_name, 'supporting' AS kind, COUNT(*) AS row_count, 4 AS column_count,
       'fiscal_month, kpi_id, value, notes' AS column_names, COUNT(*) = 0 AS is_empty
FROM kpi_values
UNION ALL
SELECT 'kpi_targets' AS table_name, 'supporting' AS kind, COUNT(*) AS row_count, 4 AS column_count,
       'kpi_id, fiscal_month, target_value, traffic_light_thresholds' AS column_names, COUNT(*) = 0 AS is_empty
FROM kpi_targets
