-- continues _steps.sql
SELECT event_id, state_abbr, begin_time FROM storm_region
