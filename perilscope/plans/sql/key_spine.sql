-- continues _steps.sql
SELECT * FROM spine
