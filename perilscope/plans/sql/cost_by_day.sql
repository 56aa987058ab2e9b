-- continues _steps.sql
SELECT usage_date, sum(cost_usd) AS total_cost_usd FROM priced GROUP BY usage_date
