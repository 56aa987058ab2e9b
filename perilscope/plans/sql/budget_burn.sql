WITH job_names AS (
    SELECT record_id, coalesce(arg_max(name, change_time) FILTER (WHERE change_time <= usage_start_time), arg_min(name, change_time)) AS job_name
    FROM billing_usage JOIN billing_jobs ON job_id = usage_metadata.job_id GROUP BY record_id
),
pipeline_names AS (
    SELECT record_id, coalesce(arg_max(name, change_time) FILTER (WHERE change_time <= usage_start_time), arg_min(name, change_time)) AS pipeline_name
    FROM billing_usage JOIN billing_pipelines ON pipeline_id = usage_metadata.pipeline_id GROUP BY record_id
),
prices AS (
    SELECT record_id, arg_max(pricing."default", price_start_time) AS price
    FROM billing_usage u JOIN list_prices p ON p.sku_name = u.sku_name AND currency_code = 'USD' AND price_start_time <= usage_start_time
     AND (price_end_time IS NULL OR usage_start_time < price_end_time)
    GROUP BY record_id
),
days AS (
    SELECT usage_date, CAST(sum(coalesce(usage_quantity * price, 0)) AS DECIMAL(38, 12)) AS cost_usd
    FROM billing_usage LEFT JOIN job_names USING (record_id) LEFT JOIN pipeline_names USING (record_id) LEFT JOIN prices USING (record_id)
    WHERE regexp_matches(job_name, 'hazard_ingestion_job|storm_events_etl|gold_etl')
       OR regexp_matches(pipeline_name, 'dlt_earthquakes_pipeline|dlt_alerts_pipeline|dlt_gold_pipeline')
    GROUP BY usage_date
),
so_far AS (SELECT *, CAST(sum(cost_usd) OVER (ORDER BY usage_date) AS DECIMAL(38, 12)) AS running_cost_usd FROM days)
SELECT *, CAST(running_cost_usd AS DOUBLE) / 400 * 100 AS pct_of_cap FROM so_far
