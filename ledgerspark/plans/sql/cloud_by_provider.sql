SELECT provider, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS total
FROM cloud_costs
WHERE fiscal_month = '2024-02' AND provider IS NOT NULL
GROUP BY provider
