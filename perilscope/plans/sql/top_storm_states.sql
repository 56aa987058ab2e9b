-- continues _steps.sql
SELECT state_abbr, state_name, CAST(sum(storm_event_count) AS BIGINT) AS storm_event_count
FROM gold GROUP BY state_abbr, state_name
ORDER BY storm_event_count DESC, state_abbr ASC
LIMIT 10
