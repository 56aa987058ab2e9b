-- continues _steps.sql
SELECT state_abbr, activity_date, earthquake_count, avg_magnitude, max_magnitude, alert_count, severe_alert_count, storm_event_count, storm_damage_total_usd, storm_deaths_direct, storm_severity_score_sum, state_name, _refreshed_at FROM gold
