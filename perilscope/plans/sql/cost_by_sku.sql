-- continues _steps.sql
SELECT sku_name, sum(cost_usd) AS total_cost_usd FROM priced GROUP BY sku_name
