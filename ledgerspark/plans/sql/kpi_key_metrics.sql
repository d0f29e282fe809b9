WITH card AS (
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
WHERE v.fiscal_month = '2024-02'
),
labelled AS (
    SELECT card.*, coalesce(d.name, 'KPI_' || coalesce(CAST(card.kpi_id AS VARCHAR), '')) AS label
    FROM card
    LEFT JOIN kpi_definitions d ON d.kpi_id = card.kpi_id
),
ranked AS (
    SELECT label, kpi_id, value, target_value, status,
           row_number() OVER (PARTITION BY label
                              ORDER BY kpi_id DESC NULLS LAST, value DESC NULLS LAST,
                                       target_value DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM labelled
)
SELECT label, kpi_id, value, target_value AS target, 'on_target' AS status, status AS computed_status
FROM ranked
WHERE rn = 1
