-- continues _steps.sql
SELECT id, count(*) AS sightings, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT mag) AS mag_values
FROM quake_silver GROUP BY id
