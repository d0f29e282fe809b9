WITH months AS (
    SELECT DISTINCT fiscal_month FROM budget_lines WHERE version = 'BUDGET_2024' AND fiscal_month IS NOT NULL
),
budget AS (
    SELECT project_id, SUM(amount_base) AS amount FROM budget_lines
    WHERE version = 'BUDGET_2024' AND fiscal_month IN (FROM months) AND project_id IS NOT NULL GROUP BY project_id
),
actual AS (
    SELECT project_id, SUM(amount_base) AS amount FROM gl_actuals
    WHERE fiscal_month IN (FROM months) AND project_id IS NOT NULL GROUP BY project_id
),
cloud AS (
    SELECT project_id, SUM(amount) AS amount FROM cloud_costs
    WHERE fiscal_month IN (FROM months) AND project_id IS NOT NULL GROUP BY project_id
),
capex AS (
    SELECT project_id, SUM(planned_amount) AS amount FROM capex_plan
    WHERE planned_month IN (FROM months) AND project_id IS NOT NULL GROUP BY project_id
),
projects AS (
    SELECT project_id FROM budget UNION SELECT project_id FROM actual UNION SELECT project_id FROM cloud UNION SELECT project_id FROM capex
)
SELECT p.project_id,
       CAST(COALESCE(b.amount, 0) AS DOUBLE) AS budget, CAST(COALESCE(a.amount, 0) AS DOUBLE) AS actual,
       CAST(COALESCE(c.amount, 0) AS DOUBLE) AS cloud_cost, CAST(COALESCE(x.amount, 0) AS DOUBLE) AS planned_capex,
       CAST(COALESCE(b.amount, 0) - COALESCE(a.amount, 0) AS DOUBLE) AS remaining
FROM projects p
LEFT JOIN budget b USING (project_id)
LEFT JOIN actual a USING (project_id)
LEFT JOIN cloud c USING (project_id)
LEFT JOIN capex x USING (project_id)
