SELECT 'earthquakes' AS kind, strftime(timezone('UTC', fetched_at), '%Y') AS year,
       strftime(timezone('UTC', fetched_at), '%m') AS month, strftime(timezone('UTC', fetched_at), '%d') AS day,
       timezone('UTC', fetched_at) AS fetched_at, CAST(COALESCE(len(features), 0) AS INTEGER) AS feature_count
FROM quake_polls
UNION ALL
SELECT 'alerts', strftime(timezone('UTC', fetched_at), '%Y'), strftime(timezone('UTC', fetched_at), '%m'),
       strftime(timezone('UTC', fetched_at), '%d'), timezone('UTC', fetched_at),
       CAST(COALESCE(len(features), 0) AS INTEGER)
FROM alert_polls
