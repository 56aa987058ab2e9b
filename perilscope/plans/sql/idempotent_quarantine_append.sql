-- continues _steps.sql
WITH q AS (SELECT count(*) AS n FROM storm_checked WHERE (e1 OR e2 OR e3 OR e4 OR e5 OR w1 OR w2 OR w3))
SELECT 1 AS load_no, n AS quarantine_count FROM q
UNION ALL SELECT 2, n FROM q
