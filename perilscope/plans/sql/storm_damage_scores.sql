-- continues _steps.sql
SELECT EVENT_ID, source_file, p.damage_usd AS damage_property_usd, c.damage_usd AS damage_crops_usd,
       p.damage_usd + c.damage_usd AS damage_total_usd,
       100 * coalesce(DEATHS_DIRECT, 0) + 10 * coalesce(INJURIES_DIRECT, 0)
           + coalesce(p.damage_usd + c.damage_usd, 0) / 1e6 AS severity_score
FROM storm_details
JOIN dollars p ON p.damage_text IS NOT DISTINCT FROM DAMAGE_PROPERTY
JOIN dollars c ON c.damage_text IS NOT DISTINCT FROM DAMAGE_CROPS
