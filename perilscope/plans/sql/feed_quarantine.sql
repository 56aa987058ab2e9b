-- continues _steps.sql
WITH flagged AS (
    SELECT 'earthquakes' AS kind, landing_path, pos, id, [
        CASE WHEN NOT coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, false) THEN 'valid_coordinates' END,
        CASE WHEN id IS NULL THEN 'valid_event_id' END,
        CASE WHEN event_time IS NULL THEN 'valid_event_time' END,
        CASE WHEN NOT coalesce(mag BETWEEN -2 AND 10, false) THEN 'valid_magnitude' END] AS names
    FROM quake_sightings
    UNION ALL
    SELECT 'alerts', landing_path, pos, id, [
        CASE WHEN id IS NULL THEN 'valid_alert_id' END,
        CASE WHEN effective IS NULL THEN 'valid_effective' END,
        CASE WHEN event IS NULL THEN 'valid_event' END,
        CASE WHEN severity IS NULL THEN 'valid_severity' END]
    FROM alert_sightings
)
SELECT kind, landing_path, pos, id, list_filter(names, lambda n: n IS NOT NULL) AS failed_checks
FROM flagged WHERE len(failed_checks) > 0
