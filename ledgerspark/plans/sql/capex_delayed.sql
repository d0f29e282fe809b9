SELECT project_id, dept_id, asset_class,
       strftime(CAST(planned_month || '-01' AS DATE) + INTERVAL 90 DAY, '%Y-%m') AS planned_month,
       planned_amount, status, can_delay, delay_sensitivity_days
FROM capex_plan
