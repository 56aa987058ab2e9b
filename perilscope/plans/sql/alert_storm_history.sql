-- continues _steps.sql
WITH latest AS (
    SELECT * FROM alert_silver
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, state_abbr DESC NULLS LAST,
                                severity DESC NULLS LAST, effective DESC NULLS LAST, event DESC NULLS LAST) = 1
)
SELECT a.id, a.event, a.severity, a.state_abbr, a.effective, count(s.event_id) AS storm_event_count,
       coalesce(sum(s.damage_total_usd), 0) AS storm_damage_total_usd,
       CAST(coalesce(sum(s.deaths_direct), 0) AS BIGINT) AS storm_deaths_direct,
       coalesce(sum(s.severity_score), 0) AS storm_severity_score_sum
FROM latest a LEFT JOIN storm_region s ON s.state_abbr = a.state_abbr AND s.begin_time < a.effective
WHERE a.state_abbr IN (SELECT state_abbr FROM dim)
GROUP BY ALL
