SELECT channel, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS total
FROM marketing_spend
WHERE fiscal_month = '2024-02' AND channel IS NOT NULL
GROUP BY channel
