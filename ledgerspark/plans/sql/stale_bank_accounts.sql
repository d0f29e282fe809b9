WITH latest AS (SELECT MAX(date) AS as_of FROM cash_balances),
per_account AS (
    SELECT bank_account_id, MAX(date) AS last_date
    FROM cash_balances
    WHERE bank_account_id IS NOT NULL
    GROUP BY bank_account_id
)
SELECT p.bank_account_id,
       p.last_date,
       CAST((SELECT COALESCE(SUM(c.ending_cash), 0) FROM cash_balances c
             WHERE c.bank_account_id = p.bank_account_id AND c.date = p.last_date) AS DOUBLE) AS last_ending_cash,
       CAST(date_diff('day', p.last_date, (SELECT as_of FROM latest)) AS INTEGER) AS days_behind
FROM per_account p
WHERE p.last_date IS NULL OR p.last_date < (SELECT as_of FROM latest)
