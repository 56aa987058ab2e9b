-- continues _steps.sql
WITH dim AS (SELECT state_abbr FROM state_codes),
latest AS (
    SELECT * FROM alert_silver
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, state_abbr DESC NULLS LAST,
                                severity DESC NULLS LAST, effective DESC NULLS LAST, expires DESC NULLS LAST) = 1
),
timed AS (
    SELECT state_abbr, effective, expires FROM latest
    WHERE state_abbr IS NOT NULL AND state_abbr IN (SELECT state_abbr FROM dim)
      AND expires IS NOT NULL AND expires > effective
),
days AS (
    SELECT state_abbr, effective, expires,
           unnest(generate_series(CAST(CAST(effective AS DATE) AS TIMESTAMP),
                                  CAST(CAST(expires - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP),
                                  INTERVAL 1 DAY)) AS day_start
    FROM timed
),
pieces AS (
    SELECT state_abbr, CAST(day_start AS DATE) AS activity_date,
           greatest(effective, day_start) AS s, least(expires, day_start + INTERVAL 1 DAY) AS e
    FROM days
),
marked AS (
    SELECT *, max(e) OVER (PARTITION BY state_abbr, activity_date ORDER BY s, e
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM pieces
),
numbered AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY state_abbr, activity_date ORDER BY s, e
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM marked
),
islands AS (
    SELECT state_abbr, activity_date, island, min(s) AS s, max(e) AS e, count(*) AS n FROM numbered GROUP BY ALL
)
SELECT state_abbr, activity_date, CAST(sum(n) AS BIGINT) AS alert_count,
       sum(epoch_us(e) - epoch_us(s)) / 3600000000.0 AS active_hours
FROM islands GROUP BY state_abbr, activity_date
