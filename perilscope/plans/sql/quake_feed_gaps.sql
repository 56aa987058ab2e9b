WITH fetches AS (SELECT DISTINCT timezone('UTC', fetched_at) AS fetched FROM quake_polls WHERE fetched_at IS NOT NULL),
pairs AS (SELECT fetched AS lost_from, lead(fetched) OVER (ORDER BY fetched) - INTERVAL 1 HOUR AS lost_until FROM fetches)
SELECT lost_from, lost_until, (epoch_us(lost_until) - epoch_us(lost_from)) / 6e7 AS lost_minutes
FROM pairs WHERE lost_until > lost_from
