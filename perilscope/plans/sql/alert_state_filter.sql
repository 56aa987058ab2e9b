-- continues _steps.sql
SELECT id, state_abbr, effective, severity FROM alert_region
