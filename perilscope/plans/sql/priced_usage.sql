-- continues _steps.sql
SELECT usage_date, usage_start_time, sku_name, usage_quantity, resource_name, unit_price_usd, cost_usd FROM priced
