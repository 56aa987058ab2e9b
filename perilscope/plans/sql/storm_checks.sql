-- continues _steps.sql
SELECT EVENT_ID, source_file, list_filter([CASE WHEN e1 THEN {'name': 'event_id_is_not_null_and_not_empty'} END, CASE WHEN e2 THEN {'name': 'state_is_not_null_and_not_empty'} END, CASE WHEN e3 THEN {'name': 'begin_date_time_is_not_null'} END, CASE WHEN e4 THEN {'name': 'event_type_is_not_null_and_not_empty'} END, CASE WHEN e5 THEN {'name': 'state_fips_is_in_range'} END], lambda x: x IS NOT NULL) AS _errors, list_filter([CASE WHEN w1 THEN {'name': 'cz_fips_is_not_null'} END, CASE WHEN w2 THEN {'name': 'magnitude_is_in_range'} END, CASE WHEN w3 THEN {'name': 'deaths_direct_is_in_range'} END], lambda x: x IS NOT NULL) AS _warnings FROM storm_checked
