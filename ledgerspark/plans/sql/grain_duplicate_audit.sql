SELECT 'gl_actuals' AS table_name, 'fiscal_month, account_id, dept_id, project_id, currency_code' AS grain, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n > 1) AS multi_row_keys, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_multi_row_keys
FROM (SELECT fiscal_month, account_id, dept_id, project_id, currency_code, COUNT(*) AS n FROM gl_actuals GROUP BY ALL)
UNION ALL
SELECT 'budget_lines' AS table_name, 'fiscal_month, account_id, dept_id, project_id, currency_code, version' AS grain, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n > 1) AS multi_row_keys, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_multi_row_keys
FROM (SELECT fiscal_month, account_id, dept_id, project_id, currency_code, version, COUNT(*) AS n FROM budget_lines GROUP BY ALL)
UNION ALL
SELECT 'cash_balances' AS table_name, 'date, bank_account_id' AS grain, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n > 1) AS multi_row_keys, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_multi_row_keys
FROM (SELECT date, bank_account_id, COUNT(*) AS n FROM cash_balances GROUP BY ALL)
UNION ALL
SELECT 'capex_plan' AS table_name, 'project_id, asset_class, planned_month' AS grain, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n > 1) AS multi_row_keys, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_multi_row_keys
FROM (SELECT project_id, asset_class, planned_month, COUNT(*) AS n FROM capex_plan GROUP BY ALL)
UNION ALL
SELECT 'cloud_costs' AS table_name, 'fiscal_month, provider, service, env' AS grain, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n > 1) AS multi_row_keys, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_multi_row_keys
FROM (SELECT fiscal_month, provider, service, env, COUNT(*) AS n FROM cloud_costs GROUP BY ALL)
UNION ALL
SELECT 'marketing_spend' AS table_name, 'fiscal_month, campaign_id, channel' AS grain, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n > 1) AS multi_row_keys, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_multi_row_keys
FROM (SELECT fiscal_month, campaign_id, channel, COUNT(*) AS n FROM marketing_spend GROUP BY ALL)
UNION ALL
SELECT 'kpi_values' AS table_name, 'fiscal_month, kpi_id' AS grain, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n > 1) AS multi_row_keys, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_multi_row_keys
FROM (SELECT fiscal_month, kpi_id, COUNT(*) AS n FROM kpi_values GROUP BY ALL)
UNION ALL
SELECT 'kpi_targets' AS table_name, 'fiscal_month, kpi_id' AS grain, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n > 1) AS multi_row_keys, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_multi_row_keys
FROM (SELECT fiscal_month, kpi_id, COUNT(*) AS n FROM kpi_targets GROUP BY ALL)
