-- continues _steps.sql
WITH counts AS (
    SELECT (SELECT count(DISTINCT EVENT_ID) FROM storm_checked WHERE NOT (e1 OR e2 OR e3 OR e4 OR e5)) AS b,
           (SELECT count(*) FROM storm_checked WHERE (e1 OR e2 OR e3 OR e4 OR e5 OR w1 OR w2 OR w3)) AS q
)
SELECT q AS quarantine_count, CASE WHEN b + q = 0 THEN NULL ELSE q / (b + q) * 100 END AS quarantine_rate_pct
FROM counts
