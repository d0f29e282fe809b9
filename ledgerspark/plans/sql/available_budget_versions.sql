SELECT DISTINCT version
FROM budget_lines
WHERE version IS NOT NULL
ORDER BY version
