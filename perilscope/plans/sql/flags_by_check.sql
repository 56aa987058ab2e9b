-- continues _steps.sql
WITH flagged AS (
    SELECT list_filter([CASE WHEN e1 THEN {'name': 'event_id_is_not_null_and_not_empty'} END, CASE WHEN e2 THEN {'name': 'state_is_not_null_and_not_empty'} END, CASE WHEN e3 THEN {'name': 'begin_date_time_is_not_null'} END, CASE WHEN e4 THEN {'name': 'event_type_is_not_null_and_not_empty'} END, CASE WHEN e5 THEN {'name': 'state_fips_is_in_range'} END], lambda x: x IS NOT NULL) AS errs, list_filter([CASE WHEN w1 THEN {'name': 'cz_fips_is_not_null'} END, CASE WHEN w2 THEN {'name': 'magnitude_is_in_range'} END, CASE WHEN w3 THEN {'name': 'deaths_direct_is_in_range'} END], lambda x: x IS NOT NULL) AS warns FROM storm_checked WHERE (e1 OR e2 OR e3 OR e4 OR e5 OR w1 OR w2 OR w3)
),
flags AS (
    SELECT unnest(errs).name AS check_name, 'error' AS criticality FROM flagged
    UNION ALL
    SELECT unnest(warns).name AS check_name, 'warn' AS criticality FROM flagged
)
SELECT check_name, criticality, count(*) AS flag_count FROM flags GROUP BY ALL
