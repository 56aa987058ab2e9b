-- continues _steps.sql
WITH counted AS (
    SELECT EVENT_ID, source_file,
           CAST(e1::INT + e2::INT + e3::INT + e4::INT + e5::INT AS INTEGER) AS error_count,
           CAST(w1::INT + w2::INT + w3::INT AS INTEGER) AS warning_count
    FROM storm_checked
)
SELECT EVENT_ID, source_file, error_count, warning_count, error_count = 0 AS is_valid,
       error_count + warning_count > 0 AS is_quarantined
FROM counted
