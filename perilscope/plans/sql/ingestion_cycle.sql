-- continues _steps.sql
SELECT 'earthquakes_bronze' AS table_name, (SELECT count(*) FROM quake_polls) AS row_count
UNION ALL SELECT 'earthquakes_silver', (SELECT count(*) FROM quake_silver)
UNION ALL SELECT 'alerts_bronze', (SELECT count(*) FROM alert_polls)
UNION ALL SELECT 'alerts_silver', (SELECT count(*) FROM alert_silver)
