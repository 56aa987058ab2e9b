-- continues _steps.sql
WITH dated AS (
    SELECT EVENT_ID, strptime(regexp_extract(source_file, '_c([0-9]{8})', 1), '%Y%m%d')::DATE AS valid_from,
           ROW(STATE, STATE_FIPS, CZ_FIPS, EVENT_TYPE, BEGIN_DATE_TIME, END_DATE_TIME, MAGNITUDE, DEATHS_DIRECT,
               DEATHS_INDIRECT, INJURIES_DIRECT, INJURIES_INDIRECT, DAMAGE_PROPERTY, DAMAGE_CROPS, EPISODE_NARRATIVE) AS content,
           * EXCLUDE (EVENT_ID)
    FROM storm_valid
),
by_date AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY EVENT_ID, valid_from ORDER BY STATE DESC NULLS LAST, STATE_FIPS DESC NULLS LAST, CZ_FIPS DESC NULLS LAST, EVENT_TYPE DESC NULLS LAST, BEGIN_DATE_TIME DESC NULLS LAST, END_DATE_TIME DESC NULLS LAST, MAGNITUDE DESC NULLS LAST, DEATHS_DIRECT DESC NULLS LAST, DEATHS_INDIRECT DESC NULLS LAST, INJURIES_DIRECT DESC NULLS LAST, INJURIES_INDIRECT DESC NULLS LAST, DAMAGE_PROPERTY DESC NULLS LAST, DAMAGE_CROPS DESC NULLS LAST, EPISODE_NARRATIVE DESC NULLS LAST, source_file DESC) = 1
),
versions AS (
    SELECT * FROM by_date QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY EVENT_ID ORDER BY valid_from)
)
SELECT EVENT_ID, CAST(row_number() OVER w AS INTEGER) AS version_no, valid_from, lead(valid_from) OVER w AS valid_to,
       STATE, STATE_FIPS, CZ_FIPS, EVENT_TYPE, BEGIN_DATE_TIME, END_DATE_TIME, MAGNITUDE, DEATHS_DIRECT,
       DEATHS_INDIRECT, INJURIES_DIRECT, INJURIES_INDIRECT, DAMAGE_PROPERTY, DAMAGE_CROPS, EPISODE_NARRATIVE, source_file
FROM versions WINDOW w AS (PARTITION BY EVENT_ID ORDER BY valid_from)
