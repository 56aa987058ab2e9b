-- continues _steps.sql
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS sightings,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, headline DESC NULLS LAST,
                              severity DESC NULLS LAST, state_abbr DESC NULLS LAST, effective DESC NULLS LAST,
                              expires DESC NULLS LAST) AS rn
    FROM alert_silver
)
SELECT id, headline, severity, state_abbr, effective, expires, fetched_at, sightings FROM ranked WHERE rn = 1
