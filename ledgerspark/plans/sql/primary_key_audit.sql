SELECT 'accounts' AS table_name, 'account_id' AS key_column,
       COALESCE(SUM(n), 0) AS row_count,
       COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS rows_with_duplicate_keys
FROM (SELECT "account_id" AS k, COUNT(*) AS n FROM accounts GROUP BY "account_id")
UNION ALL
SELECT 'departments' AS table_name, 'dept_id' AS key_column,
       COALESCE(SUM(n), 0) AS row_count,
       COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS rows_with_duplicate_keys
FROM (SELECT "dept_id" AS k, COUNT(*) AS n FROM departments GROUP BY "dept_id")
UNION ALL
SELECT 'fiscal_days' AS table_name, 'date' AS key_column,
       COALESCE(SUM(n), 0) AS row_count,
       COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS rows_with_duplicate_keys
FROM (SELECT "date" AS k, COUNT(*) AS n FROM fiscal_days GROUP BY "date")
