WITH per_event AS (
    SELECT EVENT_ID, count(DISTINCT source_file) AS file_count,
           count(DISTINCT row(STATE, STATE_FIPS, CZ_FIPS, EVENT_TYPE, BEGIN_DATE_TIME, END_DATE_TIME, MAGNITUDE, DEATHS_DIRECT, DEATHS_INDIRECT, INJURIES_DIRECT, INJURIES_INDIRECT, DAMAGE_PROPERTY, DAMAGE_CROPS, EPISODE_NARRATIVE)) AS versions
    FROM storm_details WHERE EVENT_ID IS NOT NULL GROUP BY EVENT_ID
)
SELECT EVENT_ID, file_count, versions, versions > 1 AS changed FROM per_event WHERE file_count >= 2
