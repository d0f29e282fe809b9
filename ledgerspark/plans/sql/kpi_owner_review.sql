WITH RECURSIVE
card AS (
SELECT v.fiscal_month, v.kpi_id,
       CAST(v.value AS DOUBLE) AS value,
       v.notes,
       CAST(t.target_value AS DOUBLE) AS target_value,
       t.traffic_light_thresholds,
       CASE WHEN t.traffic_light_thresholds IS NULL OR t.traffic_light_thresholds = ''
                 OR t.target_value IS NULL OR t.target_value = 0 THEN NULL
            WHEN v.value IS NULL THEN 'unknown'
            WHEN abs((v.value - t.target_value) / t.target_value * 100) < 5 THEN 'on_target'
            WHEN (v.value - t.target_value) / t.target_value * 100 > 0 THEN 'above_target'
            ELSE 'below_target' END AS status
FROM kpi_values v
LEFT JOIN kpi_targets t ON t.kpi_id = v.kpi_id AND t.fiscal_month = v.fiscal_month
WHERE v.fiscal_month IS NOT NULL
),
readings AS (
    SELECT kpi_id, fiscal_month, value, target_value, status,
           row_number() OVER (PARTITION BY kpi_id, fiscal_month
                              ORDER BY value DESC NULLS LAST, target_value DESC NULLS LAST, status DESC NULLS LAST) AS place
    FROM card
),
best AS (SELECT * FROM readings WHERE place = 1),
off(kpi_id, months) AS (
    SELECT kpi_id, 1 FROM best WHERE fiscal_month = '2024-02' AND status IN ('above_target', 'below_target')
    UNION ALL
    SELECT o.kpi_id, o.months + 1
    FROM off o
    JOIN best b ON b.kpi_id = o.kpi_id AND b.fiscal_month = strftime(DATE '2024-02-01' - to_months(o.months), '%Y-%m')
    WHERE b.status IN ('above_target', 'below_target')
)
SELECT d.kpi_id, d.name, d.owner, d.display_format,
       n.value, n.target_value AS target, n.status, n.value - b.value AS change,
       CAST(COALESCE((SELECT MAX(months) FROM off o WHERE o.kpi_id = d.kpi_id), 0) AS INTEGER) AS months_off_target
FROM kpi_definitions d
LEFT JOIN best n ON n.kpi_id = d.kpi_id AND n.fiscal_month = '2024-02'
LEFT JOIN best b ON b.kpi_id = d.kpi_id AND b.fiscal_month = '2024-01'
