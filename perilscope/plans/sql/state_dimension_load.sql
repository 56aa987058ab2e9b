-- continues _steps.sql
SELECT state_fips, state_abbr, state_name FROM dim
