SELECT g.*
FROM gl_actuals g
WHERE g.account_id IN (SELECT account_id FROM accounts WHERE account_type = 'Opex')
   OR NOT EXISTS (SELECT 1 FROM accounts)
