SELECT CAST((SELECT COALESCE(SUM(amount), 0) FROM cloud_costs WHERE fiscal_month = '2024-02') AS DOUBLE) AS total_cloud,
       CAST((SELECT COALESCE(SUM(amount), 0) FROM marketing_spend WHERE fiscal_month = '2024-02') AS DOUBLE) AS total_marketing
