-- continues _steps.sql
SELECT place, state_code FROM place_codes
