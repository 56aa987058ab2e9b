-- continues _steps.sql
SELECT id, event, severity, certainty, urgency, headline, area_desc, state_abbr, effective, expires, sender_name,
       timezone('UTC', now()) AS _ingest_timestamp
FROM alert_silver
