SELECT fiscal_month,
       COUNT(*) AS late_rows,
       CAST(COALESCE(SUM(amount_base), 0) AS DOUBLE) AS late_amount,
       MAX(posted_at) AS last_posted_at
FROM gl_actuals
WHERE fiscal_month IS NOT NULL
  AND regexp_full_match(fiscal_month, '[0-9]{4}-(0[1-9]|1[0-2])')
  AND posted_at IS NOT NULL
  AND epoch_us(posted_at) >= epoch_us(CAST(CAST(fiscal_month || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS TIMESTAMP))
GROUP BY fiscal_month
