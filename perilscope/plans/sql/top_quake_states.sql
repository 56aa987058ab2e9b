-- continues _steps.sql
SELECT state_abbr, state_name, CAST(sum(earthquake_count) AS BIGINT) AS earthquake_count
FROM gold GROUP BY state_abbr, state_name
ORDER BY earthquake_count DESC, state_abbr ASC
LIMIT 10
