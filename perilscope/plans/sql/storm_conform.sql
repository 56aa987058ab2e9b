SELECT EVENT_ID AS event_id, STATE AS state_name, STATE_FIPS AS state_fips, CZ_FIPS AS cz_fips,
       EVENT_TYPE AS event_type,
       CASE WHEN regexp_full_match(BEGIN_DATE_TIME, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(BEGIN_DATE_TIME, 1, 7) || '20' || substr(BEGIN_DATE_TIME, 8), '%d-%b-%Y %H:%M:%S') END AS begin_time,
       CASE WHEN regexp_full_match(END_DATE_TIME, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(END_DATE_TIME, 1, 7) || '20' || substr(END_DATE_TIME, 8), '%d-%b-%Y %H:%M:%S') END AS end_time,
       MAGNITUDE AS magnitude, DEATHS_DIRECT AS deaths_direct, DEATHS_INDIRECT AS deaths_indirect,
       INJURIES_DIRECT AS injuries_direct, INJURIES_INDIRECT AS injuries_indirect,
       DAMAGE_PROPERTY AS damage_property_raw, DAMAGE_CROPS AS damage_crops_raw,
       EPISODE_NARRATIVE AS episode_narrative
FROM storm_details
