-- continues _steps.sql
SELECT (SELECT count(DISTINCT EVENT_ID) FROM storm_checked WHERE NOT (e1 OR e2 OR e3 OR e4 OR e5)) AS bronze_count,
       (SELECT count(*) FROM storm_checked WHERE (e1 OR e2 OR e3 OR e4 OR e5 OR w1 OR w2 OR w3)) AS quarantine_count
