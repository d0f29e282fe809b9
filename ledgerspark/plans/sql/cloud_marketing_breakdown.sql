SELECT 'cloud' AS section, 'detail' AS level, provider, service, env,
       CAST(NULL AS VARCHAR) AS channel, CAST(NULL AS VARCHAR) AS campaign_id,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount
FROM cloud_costs
WHERE fiscal_month = '2024-02' AND provider IS NOT NULL AND service IS NOT NULL AND env IS NOT NULL
GROUP BY provider, service, env
UNION ALL
SELECT 'marketing', 'detail', NULL, NULL, NULL, channel, campaign_id, CAST(COALESCE(SUM(amount), 0) AS DOUBLE)
FROM marketing_spend
WHERE fiscal_month = '2024-02' AND channel IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY channel, campaign_id
UNION ALL
SELECT 'cloud', 'total', NULL, NULL, NULL, NULL, NULL,
       CAST((SELECT COALESCE(SUM(amount), 0) FROM cloud_costs WHERE fiscal_month = '2024-02') AS DOUBLE)
UNION ALL
SELECT 'marketing', 'total', NULL, NULL, NULL, NULL, NULL,
       CAST((SELECT COALESCE(SUM(amount), 0) FROM marketing_spend WHERE fiscal_month = '2024-02') AS DOUBLE)
