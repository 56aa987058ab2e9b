-- continues _steps.sql
SELECT * FROM storms_daily
