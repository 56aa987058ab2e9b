-- continues _steps.sql
WITH dim AS (SELECT state_abbr FROM state_codes),
latest AS (
    SELECT * FROM alert_silver
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, state_abbr DESC NULLS LAST,
                                severity DESC NULLS LAST, effective DESC NULLS LAST) = 1
)
SELECT state_abbr, severity, count(*) AS alert_count
FROM latest WHERE state_abbr IS NOT NULL AND state_abbr IN (SELECT state_abbr FROM dim)
GROUP BY state_abbr, severity
