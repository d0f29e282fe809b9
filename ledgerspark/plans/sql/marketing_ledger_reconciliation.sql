WITH campaigns AS (
    SELECT fiscal_month, dept_id, account_id, COALESCE(SUM(amount), 0) AS campaign_amount
    FROM marketing_spend
    GROUP BY ALL
),
ledger AS (
    SELECT fiscal_month, dept_id, account_id, COALESCE(SUM(amount_base), 0) AS ledger_amount
    FROM gl_actuals
    WHERE account_id IN (SELECT account_id FROM accounts WHERE account_type = 'Opex')
      AND account_id IN (SELECT account_id FROM marketing_spend WHERE account_id IS NOT NULL)
    GROUP BY ALL
),
aligned AS (
    SELECT CASE WHEN c.campaign_amount IS NULL THEN l.fiscal_month ELSE c.fiscal_month END AS fiscal_month,
           CASE WHEN c.campaign_amount IS NULL THEN l.dept_id ELSE c.dept_id END AS dept_id,
           CASE WHEN c.campaign_amount IS NULL THEN l.account_id ELSE c.account_id END AS account_id,
           COALESCE(c.campaign_amount, 0) AS campaign_amount, COALESCE(l.ledger_amount, 0) AS ledger_amount
    FROM campaigns c
    FULL JOIN ledger l ON COALESCE(c.fiscal_month, '<null>') = COALESCE(l.fiscal_month, '<null>')
                      AND COALESCE(c.dept_id, -1) = COALESCE(l.dept_id, -1) AND c.account_id = l.account_id
)
SELECT fiscal_month, dept_id, account_id,
       CAST(campaign_amount AS DOUBLE) AS campaign_amount, CAST(ledger_amount AS DOUBLE) AS ledger_amount,
       CAST(campaign_amount - ledger_amount AS DOUBLE) AS difference,
       CASE WHEN campaign_amount > 0 AND ledger_amount > 0 THEN CAST(least(campaign_amount, ledger_amount) AS DOUBLE) ELSE 0 END AS counted_twice
FROM aligned
