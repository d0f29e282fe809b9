WITH RECURSIVE
ends AS (
    SELECT MAX(date) AS as_of
    FROM cash_balances
    WHERE date IS NOT NULL
    GROUP BY strftime(date, '%Y-%m')
),
start AS (
    SELECT e.as_of,
           (SELECT COALESCE(SUM(c.ending_cash), 0) FROM cash_balances c WHERE c.date = e.as_of) AS cash0,
           (SELECT COALESCE(SUM(g.amount_base), 0) FROM gl_actuals g
             WHERE g.account_id IN (SELECT account_id FROM accounts WHERE account_type = 'Opex')
               AND g.fiscal_month BETWEEN strftime(e.as_of - INTERVAL 3 MONTH, '%Y-%m') AND strftime(e.as_of, '%Y-%m'))
         + (SELECT COALESCE(SUM(p.gross_pay), 0) + COALESCE(SUM(p.taxes), 0)
                 + COALESCE(SUM(p.benefits), 0) + COALESCE(SUM(p.contractor_cost), 0)
              FROM payroll_runs p
             WHERE p.pay_date BETWEEN CAST(e.as_of - INTERVAL 3 MONTH AS DATE) AND e.as_of)
         + (SELECT COALESCE(SUM(x.amount), 0) FROM cloud_costs x
             WHERE x.fiscal_month BETWEEN strftime(e.as_of - INTERVAL 3 MONTH, '%Y-%m') AND strftime(e.as_of, '%Y-%m'))
         + (SELECT COALESCE(SUM(m.amount), 0) FROM marketing_spend m
             WHERE m.fiscal_month BETWEEN strftime(e.as_of - INTERVAL 3 MONTH, '%Y-%m') AND strftime(e.as_of, '%Y-%m'))
           AS total
    FROM ends e
),
capex AS (
    SELECT planned_month AS month, SUM(planned_amount) AS capex
    FROM capex_plan
    WHERE planned_month IS NOT NULL AND planned_amount IS NOT NULL
    GROUP BY planned_month
),
proj(as_of, n, cum, thrice) AS (
    SELECT s.as_of, 1, COALESCE(cx.capex, 0), 3 * (s.cash0 - COALESCE(cx.capex, 0)) - s.total
    FROM start s
    LEFT JOIN capex cx ON cx.month = strftime(date_trunc('month', s.as_of) + INTERVAL 1 MONTH, '%Y-%m')
    WHERE s.total <> 0
    UNION ALL
    SELECT p.as_of, p.n + 1, p.cum + COALESCE(cx.capex, 0),
           3 * (s.cash0 - p.cum - COALESCE(cx.capex, 0)) - (p.n + 1) * s.total
    FROM proj p
    JOIN start s ON s.as_of = p.as_of
    LEFT JOIN capex cx ON cx.month = strftime(date_trunc('month', s.as_of) + to_months(p.n + 1), '%Y-%m')
    WHERE p.n < 60 AND p.thrice > 0
)
SELECT p.as_of, strftime(a.as_of, '%Y-%m') AS month, CAST(p.n AS INTEGER) AS months_ahead,
       round(CAST(p.thrice AS DOUBLE) / 3, 2) AS projected_cash,
       CAST(a.cash0 AS DOUBLE) AS actual_cash,
       round(CAST(p.thrice AS DOUBLE) / 3, 2) - CAST(a.cash0 AS DOUBLE) AS error
FROM proj p
JOIN start a ON date_diff('month', p.as_of, a.as_of) = p.n
