-- continues _steps.sql
WITH flags AS (
    SELECT (id IS NULL)::INT AS f1,
           (NOT COALESCE(mag IS NOT NULL AND mag BETWEEN -2 AND 10, false))::INT AS f2,
           (event_time IS NULL)::INT AS f3,
           (NOT COALESCE(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, false))::INT AS f4
    FROM quake_sightings
)
SELECT 'valid_event_id' AS expectation, CAST(COALESCE(sum(f1), 0) AS BIGINT) AS failed_rows FROM flags
UNION ALL SELECT 'valid_magnitude', CAST(COALESCE(sum(f2), 0) AS BIGINT) FROM flags
UNION ALL SELECT 'valid_event_time', CAST(COALESCE(sum(f3), 0) AS BIGINT) FROM flags
UNION ALL SELECT 'valid_coordinates', CAST(COALESCE(sum(f4), 0) AS BIGINT) FROM flags
UNION ALL SELECT 'all', CAST(COALESCE(sum(greatest(f1, f2, f3, f4)), 0) AS BIGINT) FROM flags
