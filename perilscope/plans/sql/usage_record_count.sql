-- continues _steps.sql
SELECT count(*) AS record_count FROM priced
