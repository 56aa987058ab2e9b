-- continues _steps.sql
SELECT sum(cost_usd) AS total_cost_usd FROM priced
