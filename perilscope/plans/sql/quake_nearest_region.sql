-- continues _steps.sql
WITH latest AS (
    SELECT * FROM quake_silver QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landing_path DESC, pos DESC) = 1
),
coded AS (
    SELECT l.*, d.state_abbr FROM latest l LEFT JOIN place_codes USING (place) LEFT JOIN dim d ON d.state_abbr = state_code
),
placed AS (SELECT longitude AS x, latitude AS y, min(state_abbr) AS abbr FROM coded WHERE state_abbr IS NOT NULL GROUP BY ALL),
measured AS (
    SELECT id, abbr, round(2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - y) / 2) ** 2
             + cos(radians(latitude)) * cos(radians(y)) * sin(radians(longitude - x) / 2) ** 2))), 3) AS km
    FROM coded, placed WHERE state_abbr IS NULL
),
nearest AS (SELECT id, min({'km': km, 'abbr': abbr}) AS found FROM measured GROUP BY id)
SELECT id, place, longitude, latitude, found.abbr AS state_abbr, found.km AS distance_km
FROM coded LEFT JOIN nearest USING (id) WHERE state_abbr IS NULL
