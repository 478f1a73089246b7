WITH {metric_rows},
distinct_samples AS (
  SELECT DISTINCT subject_id, sourceName, sourceVersion, unit, creationDate, startDate, endDate, value, device, utc_ts
  FROM utc_records WHERE type = 'HKQuantityTypeIdentifierHeartRate'
),
readings AS (
  SELECT subject_id, sourceName, date_trunc('minute', utc_ts AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York') AS minute,
         avg(TRY_CAST(value AS DOUBLE)) AS bpm
  FROM distinct_samples
  WHERE utc_ts IS NOT NULL AND TRY_CAST(value AS DOUBLE) > 45 AND TRY_CAST(value AS DOUBLE) < 200
  GROUP BY ALL
)
SELECT a.subject_id, a.sourceName AS source_a, b.sourceName AS source_b, count(*) AS minutes,
       avg(a.bpm) AS mean_a, avg(b.bpm) AS mean_b, avg(abs(a.bpm - b.bpm)) AS mean_abs_difference
FROM readings a JOIN readings b
  ON a.subject_id = b.subject_id AND a.minute = b.minute AND a.sourceName < b.sourceName
GROUP BY ALL
