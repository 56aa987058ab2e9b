SELECT u.record_id, u.sku_name, timezone('UTC', u.usage_start_time) AS usage_start_time, u.usage_quantity,
       lp.pricing."default" AS unit_price_usd, u.usage_quantity * lp.pricing."default" AS cost_usd
FROM billing_usage u
LEFT JOIN list_prices lp
  ON lp.sku_name = u.sku_name AND lp.currency_code = 'USD'
 AND lp.price_start_time <= u.usage_start_time
 AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
