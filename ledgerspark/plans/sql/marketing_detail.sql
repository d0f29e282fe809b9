SELECT channel, campaign_id, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount
FROM marketing_spend
WHERE fiscal_month = '2024-02' AND channel IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY channel, campaign_id
