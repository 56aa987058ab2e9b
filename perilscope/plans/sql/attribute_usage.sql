-- continues _steps.sql
SELECT record_id, job_name, pipeline_name, resource_name FROM attributed
