SELECT DISTINCT type FROM health_records
