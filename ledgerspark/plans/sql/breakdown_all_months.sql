WITH months AS (
    SELECT fiscal_month FROM cloud_costs WHERE fiscal_month IS NOT NULL
    UNION
    SELECT fiscal_month FROM marketing_spend WHERE fiscal_month IS NOT NULL
)
SELECT fiscal_month, 'cloud' AS section, 'detail' AS level, provider, service, env,
       CAST(NULL AS VARCHAR) AS channel, CAST(NULL AS VARCHAR) AS campaign_id,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount
FROM cloud_costs
WHERE fiscal_month IS NOT NULL AND provider IS NOT NULL AND service IS NOT NULL AND env IS NOT NULL
GROUP BY fiscal_month, provider, service, env
UNION ALL
SELECT fiscal_month, 'marketing', 'detail', NULL, NULL, NULL, channel, campaign_id,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE)
FROM marketing_spend
WHERE fiscal_month IS NOT NULL AND channel IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY fiscal_month, channel, campaign_id
UNION ALL
SELECT m.fiscal_month, 'cloud', 'total', NULL, NULL, NULL, NULL, NULL,
       CAST((SELECT COALESCE(SUM(c.amount), 0) FROM cloud_costs c WHERE c.fiscal_month = m.fiscal_month) AS DOUBLE)
FROM months m
UNION ALL
SELECT m.fiscal_month, 'marketing', 'total', NULL, NULL, NULL, NULL, NULL,
       CAST((SELECT COALESCE(SUM(s.amount), 0) FROM marketing_spend s WHERE s.fiscal_month = m.fiscal_month) AS DOUBLE)
FROM months m
