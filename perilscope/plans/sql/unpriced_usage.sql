-- continues _steps.sql
SELECT sku_name, count(*) AS record_count, sum(usage_quantity) AS usage_quantity_sum,
       min(usage_start_time) AS first_start, max(usage_start_time) AS last_start
FROM priced WHERE cost_usd IS NULL GROUP BY sku_name
