-- continues _steps.sql
SELECT * FROM alerts_daily
