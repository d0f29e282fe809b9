SELECT 'accounts' AS table_name, 'account_type' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT account_type AS label, COUNT(*) AS row_count, lower(trim(account_type)) AS normalized_label
          FROM accounts WHERE account_type IS NOT NULL GROUP BY account_type)
)
WHERE variants > 1
UNION ALL
SELECT 'departments' AS table_name, 'function' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT function AS label, COUNT(*) AS row_count, lower(trim(function)) AS normalized_label
          FROM departments WHERE function IS NOT NULL GROUP BY function)
)
WHERE variants > 1
UNION ALL
SELECT 'budget_lines' AS table_name, 'version' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT version AS label, COUNT(*) AS row_count, lower(trim(version)) AS normalized_label
          FROM budget_lines WHERE version IS NOT NULL GROUP BY version)
)
WHERE variants > 1
UNION ALL
SELECT 'gl_actuals' AS table_name, 'currency_code' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT currency_code AS label, COUNT(*) AS row_count, lower(trim(currency_code)) AS normalized_label
          FROM gl_actuals WHERE currency_code IS NOT NULL GROUP BY currency_code)
)
WHERE variants > 1
UNION ALL
SELECT 'cloud_costs' AS table_name, 'provider' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT provider AS label, COUNT(*) AS row_count, lower(trim(provider)) AS normalized_label
          FROM cloud_costs WHERE provider IS NOT NULL GROUP BY provider)
)
WHERE variants > 1
UNION ALL
SELECT 'cloud_costs' AS table_name, 'env' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT env AS label, COUNT(*) AS row_count, lower(trim(env)) AS normalized_label
          FROM cloud_costs WHERE env IS NOT NULL GROUP BY env)
)
WHERE variants > 1
UNION ALL
SELECT 'marketing_spend' AS table_name, 'channel' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT channel AS label, COUNT(*) AS row_count, lower(trim(channel)) AS normalized_label
          FROM marketing_spend WHERE channel IS NOT NULL GROUP BY channel)
)
WHERE variants > 1
UNION ALL
SELECT 'marketing_spend' AS table_name, 'campaign_id' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT campaign_id AS label, COUNT(*) AS row_count, lower(trim(campaign_id)) AS normalized_label
          FROM marketing_spend WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
)
WHERE variants > 1
UNION ALL
SELECT 'capex_plan' AS table_name, 'asset_class' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT asset_class AS label, COUNT(*) AS row_count, lower(trim(asset_class)) AS normalized_label
          FROM capex_plan WHERE asset_class IS NOT NULL GROUP BY asset_class)
)
WHERE variants > 1
UNION ALL
SELECT 'capex_plan' AS table_name, 'status' AS column_name, normalized_label, label, row_count, variants
FROM (
    SELECT label, row_count, normalized_label, COUNT(*) OVER (PARTITION BY normalized_label) AS variants
    FROM (SELECT status AS label, COUNT(*) AS row_count, lower(trim(status)) AS normalized_label
          FROM capex_plan WHERE status IS NOT NULL GROUP BY status)
)
WHERE variants > 1
