SELECT 'accounts' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "account_id", "account_name", "account_type", "rollup_group", COUNT(*) AS n FROM accounts GROUP BY ALL)
UNION ALL
SELECT 'departments' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "org_id", "dept_id", "dept_name", "cost_center", "vp", "function", COUNT(*) AS n FROM departments GROUP BY ALL)
UNION ALL
SELECT 'fiscal_days' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "date", "fiscal_month", "fiscal_quarter", "fiscal_year", "is_month_end", COUNT(*) AS n FROM fiscal_days GROUP BY ALL)
UNION ALL
SELECT 'gl_actuals' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "fiscal_month", "account_id", "dept_id", "project_id", "currency_code", "amount_local", "amount_base", "posted_at", COUNT(*) AS n FROM gl_actuals GROUP BY ALL)
UNION ALL
SELECT 'budget_lines' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "fiscal_month", "account_id", "dept_id", "project_id", "currency_code", "amount_local", "amount_base", "version", COUNT(*) AS n FROM budget_lines GROUP BY ALL)
UNION ALL
SELECT 'cash_balances' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "date", "bank_account_id", "cash_in", "cash_out", "ending_cash", COUNT(*) AS n FROM cash_balances GROUP BY ALL)
UNION ALL
SELECT 'payroll_runs' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "period_start", "period_end", "pay_date", "dept_id", "gross_pay", "taxes", "benefits", "contractor_cost", "capitalized_labor", COUNT(*) AS n FROM payroll_runs GROUP BY ALL)
UNION ALL
SELECT 'capex_plan' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "project_id", "dept_id", "asset_class", "planned_month", "planned_amount", "status", "can_delay", "delay_sensitivity_days", COUNT(*) AS n FROM capex_plan GROUP BY ALL)
UNION ALL
SELECT 'cloud_costs' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "fiscal_month", "provider", "service", "env", "dept_id", "project_id", "amount", COUNT(*) AS n FROM cloud_costs GROUP BY ALL)
UNION ALL
SELECT 'marketing_spend' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "fiscal_month", "dept_id", "account_id", "campaign_id", "channel", "amount", COUNT(*) AS n FROM marketing_spend GROUP BY ALL)
UNION ALL
SELECT 'kpi_values' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "fiscal_month", "kpi_id", "value", "notes", COUNT(*) AS n FROM kpi_values GROUP BY ALL)
UNION ALL
SELECT 'kpi_targets' AS table_name, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_rows,
       COALESCE(SUM(n), 0) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT "kpi_id", "fiscal_month", "target_value", "traffic_light_thresholds", COUNT(*) AS n FROM kpi_targets GROUP BY ALL)
