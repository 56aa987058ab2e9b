-- continues _steps.sql
WITH ranked AS (
    SELECT id, mag, status, count(*) OVER (PARTITION BY id) AS sightings,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at ASC, mag ASC NULLS FIRST, status ASC NULLS FIRST) AS first_rank,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, mag DESC NULLS LAST, status DESC NULLS LAST) AS last_rank
    FROM quake_silver
),
firsts AS (SELECT id, sightings, mag AS first_mag, status AS first_status FROM ranked WHERE first_rank = 1),
lasts AS (SELECT id, mag AS last_mag, status AS last_status FROM ranked WHERE last_rank = 1)
SELECT f.id, f.sightings, f.first_mag, l.last_mag, f.first_status, l.last_status,
       f.first_mag IS DISTINCT FROM l.last_mag AS mag_changed,
       f.first_status IS DISTINCT FROM l.last_status AS status_changed
FROM firsts f JOIN lasts l USING (id)
