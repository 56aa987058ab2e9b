-- continues _steps.sql
SELECT event_year, event_month, count(*) AS event_count, sum(damage_total_usd) AS damage_total_usd,
       CAST(sum(deaths_direct) AS BIGINT) AS deaths_direct
FROM storm_silver GROUP BY event_year, event_month
