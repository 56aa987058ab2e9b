-- continues _steps.sql
SELECT event_year, count(*) AS row_count FROM storm_silver GROUP BY event_year
