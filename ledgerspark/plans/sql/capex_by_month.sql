SELECT planned_month, CAST(COALESCE(SUM(planned_amount), 0) AS DOUBLE) AS capex
FROM capex_plan
WHERE planned_month IS NOT NULL
GROUP BY planned_month
