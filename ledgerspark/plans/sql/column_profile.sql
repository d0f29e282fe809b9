SELECT 'accounts' AS table_name, 'account_id' AS column_name, 1 AS position, 'bigint' AS data_type, TRUE AS is_key, COUNT(*) FILTER (WHERE "account_id" IS NULL) AS null_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'account_name' AS column_name, 2 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "account_name" IS NULL) AS null_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'account_type' AS column_name, 3 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "account_type" IS NULL) AS null_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'rollup_group' AS column_name, 4 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "rollup_group" IS NULL) AS null_count FROM accounts
UNION ALL
SELECT 'departments' AS table_name, 'org_id' AS column_name, 1 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "org_id" IS NULL) AS null_count FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'dept_id' AS column_name, 2 AS position, 'bigint' AS data_type, TRUE AS is_key, COUNT(*) FILTER (WHERE "dept_id" IS NULL) AS null_count FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'dept_name' AS column_name, 3 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "dept_name" IS NULL) AS null_count FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'cost_center' AS column_name, 4 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "cost_center" IS NULL) AS null_count FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'vp' AS column_name, 5 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "vp" IS NULL) AS null_count FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'function' AS column_name, 6 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "function" IS NULL) AS null_count FROM departments
UNION ALL
SELECT 'fiscal_days' AS table_name, 'date' AS column_name, 1 AS position, 'date' AS data_type, TRUE AS is_key, COUNT(*) FILTER (WHERE "date" IS NULL) AS null_count FROM fiscal_days
UNION ALL
SELECT 'fiscal_days' AS table_name, 'fiscal_month' AS column_name, 2 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_month" IS NULL) AS null_count FROM fiscal_days
UNION ALL
SELECT 'fiscal_days' AS table_name, 'fiscal_quarter' AS column_name, 3 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_quarter" IS NULL) AS null_count FROM fiscal_days
UNION ALL
SELECT 'fiscal_days' AS table_name, 'fiscal_year' AS column_name, 4 AS position, 'int' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_year" IS NULL) AS null_count FROM fiscal_days
UNION ALL
SELECT 'fiscal_days' AS table_name, 'is_month_end' AS column_name, 5 AS position, 'boolean' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "is_month_end" IS NULL) AS null_count FROM fiscal_days
UNION ALL
SELECT 'gl_actuals' AS table_name, 'fiscal_month' AS column_name, 1 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_month" IS NULL) AS null_count FROM gl_actuals
UNION ALL
SELECT 'gl_actuals' AS table_name, 'account_id' AS column_name, 2 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "account_id" IS NULL) AS null_count FROM gl_actuals
UNION ALL
SELECT 'gl_actuals' AS table_name, 'dept_id' AS column_name, 3 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "dept_id" IS NULL) AS null_count FROM gl_actuals
UNION ALL
SELECT 'gl_actuals' AS table_name, 'project_id' AS column_name, 4 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "project_id" IS NULL) AS null_count FROM gl_actuals
UNION ALL
SELECT 'gl_actuals' AS table_name, 'currency_code' AS column_name, 5 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "currency_code" IS NULL) AS null_count FROM gl_actuals
UNION ALL
SELECT 'gl_actuals' AS table_name, 'amount_local' AS column_name, 6 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "amount_local" IS NULL) AS null_count FROM gl_actuals
UNION ALL
SELECT 'gl_actuals' AS table_name, 'amount_base' AS column_name, 7 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "amount_base" IS NULL) AS null_count FROM gl_actuals
UNION ALL
SELECT 'gl_actuals' AS table_name, 'posted_at' AS column_name, 8 AS position, 'timestamp' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "posted_at" IS NULL) AS null_count FROM gl_actuals
UNION ALL
SELECT 'budget_lines' AS table_name, 'fiscal_month' AS column_name, 1 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_month" IS NULL) AS null_count FROM budget_lines
UNION ALL
SELECT 'budget_lines' AS table_name, 'account_id' AS column_name, 2 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "account_id" IS NULL) AS null_count FROM budget_lines
UNION ALL
SELECT 'budget_lines' AS table_name, 'dept_id' AS column_name, 3 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "dept_id" IS NULL) AS null_count FROM budget_lines
UNION ALL
SELECT 'budget_lines' AS table_name, 'project_id' AS column_name, 4 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "project_id" IS NULL) AS null_count FROM budget_lines
UNION ALL
SELECT 'budget_lines' AS table_name, 'currency_code' AS column_name, 5 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "currency_code" IS NULL) AS null_count FROM budget_lines
UNION ALL
SELECT 'budget_lines' AS table_name, 'amount_local' AS column_name, 6 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "amount_local" IS NULL) AS null_count FROM budget_lines
UNION ALL
SELECT 'budget_lines' AS table_name, 'amount_base' AS column_name, 7 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "amount_base" IS NULL) AS null_count FROM budget_lines
UNION ALL
SELECT 'budget_lines' AS table_name, 'version' AS column_name, 8 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "version" IS NULL) AS null_count FROM budget_lines
UNION ALL
SELECT 'cash_balances' AS table_name, 'date' AS column_name, 1 AS position, 'date' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "date" IS NULL) AS null_count FROM cash_balances
UNION ALL
SELECT 'cash_balances' AS table_name, 'bank_account_id' AS column_name, 2 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "bank_account_id" IS NULL) AS null_count FROM cash_balances
UNION ALL
SELECT 'cash_balances' AS table_name, 'cash_in' AS column_name, 3 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "cash_in" IS NULL) AS null_count FROM cash_balances
UNION ALL
SELECT 'cash_balances' AS table_name, 'cash_out' AS column_name, 4 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "cash_out" IS NULL) AS null_count FROM cash_balances
UNION ALL
SELECT 'cash_balances' AS table_name, 'ending_cash' AS column_name, 5 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "ending_cash" IS NULL) AS null_count FROM cash_balances
UNION ALL
SELECT 'payroll_runs' AS table_name, 'period_start' AS column_name, 1 AS position, 'date' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "period_start" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'payroll_runs' AS table_name, 'period_end' AS column_name, 2 AS position, 'date' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "period_end" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'payroll_runs' AS table_name, 'pay_date' AS column_name, 3 AS position, 'date' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "pay_date" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'payroll_runs' AS table_name, 'dept_id' AS column_name, 4 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "dept_id" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'payroll_runs' AS table_name, 'gross_pay' AS column_name, 5 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "gross_pay" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'payroll_runs' AS table_name, 'taxes' AS column_name, 6 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "taxes" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'payroll_runs' AS table_name, 'benefits' AS column_name, 7 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "benefits" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'payroll_runs' AS table_name, 'contractor_cost' AS column_name, 8 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "contractor_cost" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'payroll_runs' AS table_name, 'capitalized_labor' AS column_name, 9 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "capitalized_labor" IS NULL) AS null_count FROM payroll_runs
UNION ALL
SELECT 'capex_plan' AS table_name, 'project_id' AS column_name, 1 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "project_id" IS NULL) AS null_count FROM capex_plan
UNION ALL
SELECT 'capex_plan' AS table_name, 'dept_id' AS column_name, 2 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "dept_id" IS NULL) AS null_count FROM capex_plan
UNION ALL
SELECT 'capex_plan' AS table_name, 'asset_class' AS column_name, 3 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "asset_class" IS NULL) AS null_count FROM capex_plan
UNION ALL
SELECT 'capex_plan' AS table_name, 'planned_month' AS column_name, 4 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "planned_month" IS NULL) AS null_count FROM capex_plan
UNION ALL
SELECT 'capex_plan' AS table_name, 'planned_amount' AS column_name, 5 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "planned_amount" IS NULL) AS null_count FROM capex_plan
UNION ALL
SELECT 'capex_plan' AS table_name, 'status' AS column_name, 6 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "status" IS NULL) AS null_count FROM capex_plan
UNION ALL
SELECT 'capex_plan' AS table_name, 'can_delay' AS column_name, 7 AS position, 'boolean' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "can_delay" IS NULL) AS null_count FROM capex_plan
UNION ALL
SELECT 'capex_plan' AS table_name, 'delay_sensitivity_days' AS column_name, 8 AS position, 'int' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "delay_sensitivity_days" IS NULL) AS null_count FROM capex_plan
UNION ALL
SELECT 'cloud_costs' AS table_name, 'fiscal_month' AS column_name, 1 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_month" IS NULL) AS null_count FROM cloud_costs
UNION ALL
SELECT 'cloud_costs' AS table_name, 'provider' AS column_name, 2 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "provider" IS NULL) AS null_count FROM cloud_costs
UNION ALL
SELECT 'cloud_costs' AS table_name, 'service' AS column_name, 3 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "service" IS NULL) AS null_count FROM cloud_costs
UNION ALL
SELECT 'cloud_costs' AS table_name, 'env' AS column_name, 4 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "env" IS NULL) AS null_count FROM cloud_costs
UNION ALL
SELECT 'cloud_costs' AS table_name, 'dept_id' AS column_name, 5 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "dept_id" IS NULL) AS null_count FROM cloud_costs
UNION ALL
SELECT 'cloud_costs' AS table_name, 'project_id' AS column_name, 6 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "project_id" IS NULL) AS null_count FROM cloud_costs
UNION ALL
SELECT 'cloud_costs' AS table_name, 'amount' AS column_name, 7 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "amount" IS NULL) AS null_count FROM cloud_costs
UNION ALL
SELECT 'marketing_spend' AS table_name, 'fiscal_month' AS column_name, 1 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_month" IS NULL) AS null_count FROM marketing_spend
UNION ALL
SELECT 'marketing_spend' AS table_name, 'dept_id' AS column_name, 2 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "dept_id" IS NULL) AS null_count FROM marketing_spend
UNION ALL
SELECT 'marketing_spend' AS table_name, 'account_id' AS column_name, 3 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "account_id" IS NULL) AS null_count FROM marketing_spend
UNION ALL
SELECT 'marketing_spend' AS table_name, 'campaign_id' AS column_name, 4 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "campaign_id" IS NULL) AS null_count FROM marketing_spend
UNION ALL
SELECT 'marketing_spend' AS table_name, 'channel' AS column_name, 5 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "channel" IS NULL) AS null_count FROM marketing_spend
UNION ALL
SELECT 'marketing_spend' AS table_name, 'amount' AS column_name, 6 AS position, 'decimal(18,2)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "amount" IS NULL) AS null_count FROM marketing_spend
UNION ALL
SELECT 'kpi_values' AS table_name, 'fiscal_month' AS column_name, 1 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_month" IS NULL) AS null_count FROM kpi_values
UNION ALL
SELECT 'kpi_values' AS table_name, 'kpi_id' AS column_name, 2 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "kpi_id" IS NULL) AS null_count FROM kpi_values
UNION ALL
SELECT 'kpi_values' AS table_name, 'value' AS column_name, 3 AS position, 'decimal(24,6)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "value" IS NULL) AS null_count FROM kpi_values
UNION ALL
SELECT 'kpi_values' AS table_name, 'notes' AS column_name, 4 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "notes" IS NULL) AS null_count FROM kpi_values
UNION ALL
SELECT 'kpi_targets' AS table_name, 'kpi_id' AS column_name, 1 AS position, 'bigint' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "kpi_id" IS NULL) AS null_count FROM kpi_targets
UNION ALL
SELECT 'kpi_targets' AS table_name, 'fiscal_month' AS column_name, 2 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "fiscal_month" IS NULL) AS null_count FROM kpi_targets
UNION ALL
SELECT 'kpi_targets' AS table_name, 'target_value' AS column_name, 3 AS position, 'decimal(24,6)' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "target_value" IS NULL) AS null_count FROM kpi_targets
UNION ALL
SELECT 'kpi_targets' AS table_name, 'traffic_light_thresholds' AS column_name, 4 AS position, 'string' AS data_type, FALSE AS is_key, COUNT(*) FILTER (WHERE "traffic_light_thresholds" IS NULL) AS null_count FROM kpi_targets
