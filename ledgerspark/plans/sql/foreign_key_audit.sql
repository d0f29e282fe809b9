SELECT 'gl_actuals' AS child_table, 'dept_id' AS child_column, 'departments' AS parent_table, 'dept_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE dept_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT dept_id) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_ids
FROM gl_actuals
UNION ALL
SELECT 'budget_lines' AS child_table, 'dept_id' AS child_column, 'departments' AS parent_table, 'dept_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE dept_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT dept_id) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_ids
FROM budget_lines
UNION ALL
SELECT 'payroll_runs' AS child_table, 'dept_id' AS child_column, 'departments' AS parent_table, 'dept_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE dept_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT dept_id) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_ids
FROM payroll_runs
UNION ALL
SELECT 'capex_plan' AS child_table, 'dept_id' AS child_column, 'departments' AS parent_table, 'dept_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE dept_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT dept_id) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_ids
FROM capex_plan
UNION ALL
SELECT 'cloud_costs' AS child_table, 'dept_id' AS child_column, 'departments' AS parent_table, 'dept_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE dept_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT dept_id) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_ids
FROM cloud_costs
UNION ALL
SELECT 'marketing_spend' AS child_table, 'dept_id' AS child_column, 'departments' AS parent_table, 'dept_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE dept_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT dept_id) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)) AS orphan_ids
FROM marketing_spend
UNION ALL
SELECT 'gl_actuals' AS child_table, 'account_id' AS child_column, 'accounts' AS parent_table, 'account_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE account_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT account_id) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS orphan_ids
FROM gl_actuals
UNION ALL
SELECT 'budget_lines' AS child_table, 'account_id' AS child_column, 'accounts' AS parent_table, 'account_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE account_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT account_id) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS orphan_ids
FROM budget_lines
UNION ALL
SELECT 'marketing_spend' AS child_table, 'account_id' AS child_column, 'accounts' AS parent_table, 'account_id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE account_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT account_id) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS orphan_ids
FROM marketing_spend
