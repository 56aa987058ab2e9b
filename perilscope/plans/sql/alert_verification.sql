-- continues _steps.sql
WITH latest AS (
    SELECT * FROM alert_silver QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landing_path DESC, pos DESC) = 1
),
alerts AS (
    SELECT id, state_abbr, effective, expires,
           CASE WHEN contains(event, ' ') THEN left(event, length(event) - length(split_part(event, ' ', -1)) - 1) ELSE event END AS hazard
    FROM latest WHERE state_abbr IN (SELECT state_abbr FROM dim) AND expires > effective
),
storms AS (
    SELECT event_id, state_abbr, begin_time,
           CASE WHEN event_type IN ('Hail', 'Thunderstorm Wind') THEN 'Severe Thunderstorm' ELSE event_type END AS hazard
    FROM storm_region
    WHERE begin_time BETWEEN (SELECT timezone('UTC', min(fetched_at)) FROM alert_polls) AND (SELECT timezone('UTC', max(fetched_at)) FROM alert_polls)
),
pairs AS (
    SELECT a.id, s.event_id, s.hazard, s.begin_time, a.effective FROM alerts a
    JOIN storms s ON s.state_abbr = a.state_abbr AND s.hazard = a.hazard AND a.effective <= s.begin_time AND s.begin_time < a.expires
),
leads AS (
    SELECT hazard, event_id, epoch_us(any_value(begin_time)) - epoch_us(min(effective)) AS lead FROM pairs GROUP BY ALL
)
SELECT hazard, (SELECT count(*) FROM alerts a WHERE a.hazard = h.hazard) AS alert_count,
       (SELECT count(DISTINCT id) FROM pairs p WHERE p.hazard = h.hazard) AS verified_alerts,
       (SELECT count(*) FROM storms s WHERE s.hazard = h.hazard) AS storm_count,
       (SELECT count(*) FROM leads l WHERE l.hazard = h.hazard) AS warned_storms,
       (SELECT avg(lead) / 60000000 FROM leads l WHERE l.hazard = h.hazard) AS mean_lead_minutes
FROM (SELECT hazard FROM alerts UNION SELECT hazard FROM storms) h
