-- continues _steps.sql
SELECT resource_name, usage_date, sku_name, sum(cost_usd) AS total_cost_usd,
       CAST(sum(cost_usd) AS DOUBLE) / 400 * 100 AS pct_of_cap, count(*) AS record_count
FROM priced GROUP BY resource_name, usage_date, sku_name
