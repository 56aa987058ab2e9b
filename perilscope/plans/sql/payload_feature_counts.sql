SELECT 'earthquakes' AS kind, landing_path, timezone('UTC', fetched_at) AS fetched_at,
       CAST(COALESCE(len(features), 0) AS INTEGER) AS feature_count
FROM quake_polls
UNION ALL
SELECT 'alerts', landing_path, timezone('UTC', fetched_at), CAST(COALESCE(len(features), 0) AS INTEGER)
FROM alert_polls
