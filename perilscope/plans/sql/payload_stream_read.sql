SELECT landing_path,
       CAST(strftime(timezone('UTC', fetched_at), '%Y') AS INTEGER) AS year,
       CAST(strftime(timezone('UTC', fetched_at), '%m') AS INTEGER) AS month,
       CAST(strftime(timezone('UTC', fetched_at), '%d') AS INTEGER) AS day,
       metadata."generated" AS "generated",
       CAST(len(features) AS INTEGER) AS feature_count
FROM quake_polls
