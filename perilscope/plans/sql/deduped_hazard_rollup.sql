-- continues _steps.sql
WITH quakes AS (
    SELECT * FROM quake_silver QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
        place DESC NULLS LAST, mag DESC NULLS LAST, event_time DESC NULLS LAST) = 1
),
alerts AS (
    SELECT * FROM alert_silver QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
        state_abbr DESC NULLS LAST, severity DESC NULLS LAST, effective DESC NULLS LAST) = 1
),
activity AS (
    SELECT state_code AS state_abbr, event_time::DATE AS activity_date, mag, NULL AS severe, 'quake' AS kind
    FROM quakes JOIN place_codes USING (place)
    UNION ALL
    SELECT state_abbr, effective::DATE, NULL, severity IN ('Extreme', 'Severe'), 'alert' FROM alerts
),
feeds AS (
    SELECT state_abbr, activity_date, count(*) FILTER (kind = 'quake') AS earthquake_count,
           round(avg(mag)::DECIMAL(18, 9), 2)::DOUBLE AS avg_magnitude, max(mag) AS max_magnitude,
           count(*) FILTER (kind = 'alert') AS alert_count, count(*) FILTER (severe) AS severe_alert_count
    FROM activity SEMI JOIN dim USING (state_abbr) GROUP BY ALL
)
SELECT state_abbr, activity_date, coalesce(earthquake_count, 0) AS earthquake_count, avg_magnitude, max_magnitude,
       coalesce(alert_count, 0) AS alert_count, coalesce(severe_alert_count, 0) AS severe_alert_count,
       coalesce(storm_event_count, 0) AS storm_event_count, coalesce(storm_damage_total_usd, 0) AS storm_damage_total_usd,
       coalesce(storm_deaths_direct, 0) AS storm_deaths_direct,
       coalesce(storm_severity_score_sum, 0) AS storm_severity_score_sum, state_name, now() AS _refreshed_at
FROM feeds FULL JOIN storms_daily USING (state_abbr, activity_date) JOIN dim USING (state_abbr)
