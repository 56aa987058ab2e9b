-- continues _steps.sql
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS sightings,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, mag DESC NULLS LAST, place DESC NULLS LAST,
                              status DESC NULLS LAST, event_time DESC NULLS LAST) AS rn
    FROM quake_silver
)
SELECT id, mag, place, status, event_time, fetched_at, sightings FROM ranked WHERE rn = 1
