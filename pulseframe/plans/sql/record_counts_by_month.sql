WITH {metric_rows},
monthly AS (
  SELECT type, subject_id,
         CAST(date_trunc('month', timezone('America/New_York', utc_ts AT TIME ZONE 'UTC')) AS TIMESTAMP) AS month
  FROM utc_records
)
SELECT type, month, count(*) AS records, count(DISTINCT subject_id) AS subjects,
       type IN (SELECT source_name FROM metric_registry) AS registered
FROM monthly
GROUP BY type, month
