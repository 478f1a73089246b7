WITH landed AS (
  SELECT subject_id, count(*) AS rows, count(DISTINCT export_id) AS exports
  FROM health_records GROUP BY subject_id
),
records AS (
  SELECT subject_id, count(*) AS distinct_records
  FROM (SELECT DISTINCT subject_id, type, sourceName, sourceVersion, unit, creationDate,
                        startDate, endDate, value, device FROM health_records)
  GROUP BY subject_id
),
full_rows AS (
  SELECT subject_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM health_records)
  GROUP BY subject_id
)
SELECT subject_id, rows, distinct_records, rows - distinct_records AS extra_copies,
       rows - distinct_rows AS exact_repeats, exports
FROM landed JOIN records USING (subject_id) JOIN full_rows USING (subject_id)
