SELECT EVENT_ID,
       arg_max(source_file, regexp_extract(source_file, '_c([0-9]{8})', 1) || source_file) AS latest_file,
       count(DISTINCT source_file) AS file_count, count(*) AS row_count
FROM storm_details WHERE EVENT_ID IS NOT NULL GROUP BY EVENT_ID
