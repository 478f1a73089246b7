WITH {metric_rows},
counts AS (
  SELECT subject_id, export_id, type, count(*) AS records, count(*) FILTER (WHERE utc_ts IS NULL) AS unreadable,
         min(utc_ts) AS first_start, max(utc_ts) AS last_start
  FROM utc_records GROUP BY subject_id, export_id, type
)
SELECT subject_id, export_id, type, export_path, records, unreadable, first_start, last_start
FROM counts LEFT JOIN (SELECT export_id, min(export_path) AS export_path FROM exports GROUP BY export_id) USING (export_id)
