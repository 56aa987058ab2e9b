-- continues _steps.sql
SELECT * FROM quakes_daily
