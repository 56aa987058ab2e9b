-- continues _steps.sql
SELECT CAST(sum(cost_usd) AS DOUBLE) / 400 * 100 AS pct_of_cap FROM priced
