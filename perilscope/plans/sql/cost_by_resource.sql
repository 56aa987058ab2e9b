-- continues _steps.sql
SELECT resource_name, sum(cost_usd) AS total_cost_usd FROM priced GROUP BY resource_name
