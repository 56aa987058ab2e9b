-- continues _steps.sql
SELECT landing_path, pos, id, event, severity, certainty, urgency, headline, area_desc, state_abbr, effective,
       expires, sender_name
FROM alert_sightings
