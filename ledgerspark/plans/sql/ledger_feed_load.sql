SELECT fiscal_month,
       COUNT(*) FILTER (WHERE posted_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS stored_rows,
       COUNT(*) FILTER (WHERE posted_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS streamed_rows,
       CAST(COALESCE(SUM(amount_base), 0) AS DOUBLE) AS amount,
       MAX(posted_at) AS last_posted_at
FROM gl_actuals
GROUP BY fiscal_month
