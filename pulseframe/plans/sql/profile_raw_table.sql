SELECT 'subject_id' AS "column", count(*) AS rows, count(*) - count(subject_id) AS nulls,
       count(DISTINCT subject_id) AS distinct_values, CAST(min(subject_id) AS VARCHAR) AS min_value, CAST(max(subject_id) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'export_id' AS "column", count(*) AS rows, count(*) - count(export_id) AS nulls,
       count(DISTINCT export_id) AS distinct_values, CAST(min(export_id) AS VARCHAR) AS min_value, CAST(max(export_id) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'type' AS "column", count(*) AS rows, count(*) - count(type) AS nulls,
       count(DISTINCT type) AS distinct_values, CAST(min(type) AS VARCHAR) AS min_value, CAST(max(type) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'sourceName' AS "column", count(*) AS rows, count(*) - count(sourceName) AS nulls,
       count(DISTINCT sourceName) AS distinct_values, CAST(min(sourceName) AS VARCHAR) AS min_value, CAST(max(sourceName) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'sourceVersion' AS "column", count(*) AS rows, count(*) - count(sourceVersion) AS nulls,
       count(DISTINCT sourceVersion) AS distinct_values, CAST(min(sourceVersion) AS VARCHAR) AS min_value, CAST(max(sourceVersion) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'unit' AS "column", count(*) AS rows, count(*) - count(unit) AS nulls,
       count(DISTINCT unit) AS distinct_values, CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'creationDate' AS "column", count(*) AS rows, count(*) - count(creationDate) AS nulls,
       count(DISTINCT creationDate) AS distinct_values, CAST(min(creationDate) AS VARCHAR) AS min_value, CAST(max(creationDate) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'startDate' AS "column", count(*) AS rows, count(*) - count(startDate) AS nulls,
       count(DISTINCT startDate) AS distinct_values, CAST(min(startDate) AS VARCHAR) AS min_value, CAST(max(startDate) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'endDate' AS "column", count(*) AS rows, count(*) - count(endDate) AS nulls,
       count(DISTINCT endDate) AS distinct_values, CAST(min(endDate) AS VARCHAR) AS min_value, CAST(max(endDate) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'value' AS "column", count(*) AS rows, count(*) - count(value) AS nulls,
       count(DISTINCT value) AS distinct_values, CAST(min(value) AS VARCHAR) AS min_value, CAST(max(value) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'device' AS "column", count(*) AS rows, count(*) - count(device) AS nulls,
       count(DISTINCT device) AS distinct_values, CAST(min(device) AS VARCHAR) AS min_value, CAST(max(device) AS VARCHAR) AS max_value
FROM health_records
UNION ALL
SELECT 'landed_at' AS "column", count(*) AS rows, count(*) - count(landed_at) AS nulls,
       count(DISTINCT landed_at) AS distinct_values, strftime(min(landed_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(landed_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM health_records
