-- continues _steps.sql
SELECT id, state_abbr, event_time, mag FROM quake_region
