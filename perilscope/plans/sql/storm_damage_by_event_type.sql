-- continues _steps.sql
SELECT event_type, count(*) AS event_count, sum(damage_total_usd) AS damage_total_usd,
       CAST(sum(deaths_direct) AS BIGINT) AS deaths_direct, CAST(sum(injuries_direct) AS BIGINT) AS injuries_direct,
       sum(severity_score) AS severity_score_sum
FROM storm_silver GROUP BY event_type
