WITH copies AS (
  SELECT *,
         min(landed_at) OVER rec AS first_landed_at,
         count(*) OVER rec AS copies
  FROM health_records
  WINDOW rec AS (PARTITION BY subject_id, type, sourceName, sourceVersion, unit, creationDate,
                              startDate, endDate, value, device)
)
SELECT subject_id, type, sourceName, sourceVersion, unit, creationDate, startDate, endDate,
       value, device, first_landed_at, min(export_id) AS first_export_id, copies
FROM copies
WHERE landed_at = first_landed_at
GROUP BY subject_id, type, sourceName, sourceVersion, unit, creationDate, startDate, endDate,
         value, device, first_landed_at, copies
