-- continues _steps.sql
SELECT event_id, state_name, state_fips, cz_fips, event_type, begin_time, end_time, magnitude, deaths_direct, deaths_indirect, injuries_direct, injuries_indirect, damage_property_raw, damage_crops_raw, episode_narrative, damage_property_usd, damage_crops_usd, damage_total_usd, severity_score, event_year, event_month, _ingestion_timestamp FROM storm_silver
