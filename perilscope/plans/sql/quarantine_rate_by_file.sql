WITH checked AS (
    SELECT source_file,
           EVENT_ID IS NULL OR STATE IS NULL OR STATE = '' OR BEGIN_DATE_TIME IS NULL OR EVENT_TYPE IS NULL
             OR EVENT_TYPE = '' OR COALESCE(NOT (STATE_FIPS BETWEEN 1 AND 99), false) AS has_error,
           CZ_FIPS IS NULL OR COALESCE(NOT (MAGNITUDE BETWEEN 0 AND 500), false)
             OR COALESCE(DEATHS_DIRECT IS NOT NULL AND NOT (DEATHS_DIRECT BETWEEN 0 AND 9999), false) AS has_warning
    FROM storm_details
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE has_error) AS error_rows,
       count(*) FILTER (WHERE has_error OR has_warning) AS flagged_rows,
       count(*) FILTER (WHERE has_error OR has_warning) / count(*) * 100 AS flagged_pct
FROM checked GROUP BY source_file
