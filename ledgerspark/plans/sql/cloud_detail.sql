SELECT provider, service, env, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount
FROM cloud_costs
WHERE fiscal_month = '2024-02' AND provider IS NOT NULL AND service IS NOT NULL AND env IS NOT NULL
GROUP BY provider, service, env
