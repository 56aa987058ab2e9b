-- continues _steps.sql
SELECT landing_path, pos, id, mag, place, event_type, status, tsunami_flag, event_time, longitude, latitude, depth_km
FROM quake_sightings
