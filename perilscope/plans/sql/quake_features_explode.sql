-- continues _steps.sql
SELECT landing_path, pos, id FROM quake_sightings
