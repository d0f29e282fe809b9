WITH days AS (
    SELECT bank_account_id, date, strftime(date, '%Y-%m') AS month,
           MAX(cash_in) AS cash_in, MAX(cash_out) AS cash_out, MAX(ending_cash) AS ending_cash
    FROM cash_balances
    WHERE bank_account_id IS NOT NULL AND date IS NOT NULL
    GROUP BY 1, 2, 3
),
months AS (
    SELECT bank_account_id, month, COUNT(*) AS days_reported,
           COALESCE(SUM(cash_in), 0) AS receipts, COALESCE(SUM(cash_out), 0) AS payments
    FROM days
    GROUP BY 1, 2
),
balances AS (
    SELECT m.*,
           (SELECT arg_max(d.ending_cash, d.date) FROM days d
             WHERE d.bank_account_id = m.bank_account_id AND d.month < m.month AND d.ending_cash IS NOT NULL) AS opening,
           (SELECT arg_max(d.ending_cash, d.date) FROM days d
             WHERE d.bank_account_id = m.bank_account_id AND d.month <= m.month AND d.ending_cash IS NOT NULL) AS closing
    FROM months m
)
SELECT bank_account_id, month, days_reported,
       CAST(opening AS DOUBLE) AS opening, CAST(receipts AS DOUBLE) AS receipts, CAST(payments AS DOUBLE) AS payments,
       CAST(closing AS DOUBLE) AS closing, CAST(closing - opening - receipts + payments AS DOUBLE) AS unexplained
FROM balances
