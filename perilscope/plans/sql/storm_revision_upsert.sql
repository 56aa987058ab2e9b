-- continues _steps.sql
WITH valid AS (
    SELECT * EXCLUDE (e1, e2, e3, e4, e5, w1, w2, w3),
           regexp_extract(source_file, '_d([0-9]{4})', 1) AS data_year,
           regexp_extract(source_file, '_c([0-9]{8})', 1) AS created
    FROM storm_checked WHERE NOT (e1 OR e2 OR e3 OR e4 OR e5)
),
firsts AS (
    SELECT regexp_extract(source_file, '_d([0-9]{4})', 1) AS data_year,
           min(regexp_extract(source_file, '_c([0-9]{8})', 1)) AS first_created
    FROM storm_details GROUP BY 1
),
marked AS (SELECT v.*, v.created = f.first_created AS is_first FROM valid v JOIN firsts f USING (data_year)),
target AS (
    SELECT * FROM marked WHERE is_first
    QUALIFY row_number() OVER (PARTITION BY EVENT_ID ORDER BY regexp_extract(source_file, '_c([0-9]{8})', 1) DESC, STATE DESC NULLS LAST, STATE_FIPS DESC NULLS LAST, CZ_FIPS DESC NULLS LAST, EVENT_TYPE DESC NULLS LAST, BEGIN_DATE_TIME DESC NULLS LAST, END_DATE_TIME DESC NULLS LAST, MAGNITUDE DESC NULLS LAST, DEATHS_DIRECT DESC NULLS LAST, DEATHS_INDIRECT DESC NULLS LAST, INJURIES_DIRECT DESC NULLS LAST, INJURIES_INDIRECT DESC NULLS LAST, DAMAGE_PROPERTY DESC NULLS LAST, DAMAGE_CROPS DESC NULLS LAST, EPISODE_NARRATIVE DESC NULLS LAST, source_file DESC) = 1
),
source AS (
    SELECT * FROM marked WHERE NOT is_first
    QUALIFY row_number() OVER (PARTITION BY EVENT_ID ORDER BY regexp_extract(source_file, '_c([0-9]{8})', 1) DESC, STATE DESC NULLS LAST, STATE_FIPS DESC NULLS LAST, CZ_FIPS DESC NULLS LAST, EVENT_TYPE DESC NULLS LAST, BEGIN_DATE_TIME DESC NULLS LAST, END_DATE_TIME DESC NULLS LAST, MAGNITUDE DESC NULLS LAST, DEATHS_DIRECT DESC NULLS LAST, DEATHS_INDIRECT DESC NULLS LAST, INJURIES_DIRECT DESC NULLS LAST, INJURIES_INDIRECT DESC NULLS LAST, DAMAGE_PROPERTY DESC NULLS LAST, DAMAGE_CROPS DESC NULLS LAST, EPISODE_NARRATIVE DESC NULLS LAST, source_file DESC) = 1
),
joined AS (
    SELECT t.EVENT_ID AS tk, s.EVENT_ID AS sk, row(t.STATE, t.STATE_FIPS, t.CZ_FIPS, t.EVENT_TYPE, t.BEGIN_DATE_TIME, t.END_DATE_TIME, t.MAGNITUDE, t.DEATHS_DIRECT, t.DEATHS_INDIRECT, t.INJURIES_DIRECT, t.INJURIES_INDIRECT, t.DAMAGE_PROPERTY, t.DAMAGE_CROPS, t.EPISODE_NARRATIVE) IS NOT DISTINCT FROM row(s.STATE, s.STATE_FIPS, s.CZ_FIPS, s.EVENT_TYPE, s.BEGIN_DATE_TIME, s.END_DATE_TIME, s.MAGNITUDE, s.DEATHS_DIRECT, s.DEATHS_INDIRECT, s.INJURIES_DIRECT, s.INJURIES_INDIRECT, s.DAMAGE_PROPERTY, s.DAMAGE_CROPS, s.EPISODE_NARRATIVE) AS same
    FROM target t FULL JOIN source s ON t.EVENT_ID = s.EVENT_ID
)
SELECT count(*) FILTER (WHERE tk IS NOT NULL AND sk IS NOT NULL AND NOT same) AS keys_updated,
       count(*) FILTER (WHERE tk IS NOT NULL AND sk IS NOT NULL AND same) AS keys_unchanged,
       count(*) FILTER (WHERE tk IS NULL) AS keys_inserted,
       count(*) FILTER (WHERE sk IS NULL) AS keys_kept,
       count(*) AS rows_after
FROM joined
