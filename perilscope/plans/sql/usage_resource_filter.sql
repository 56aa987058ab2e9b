-- continues _steps.sql
SELECT record_id, resource_name FROM workload
