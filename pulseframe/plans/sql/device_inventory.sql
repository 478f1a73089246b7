WITH {metric_rows}
SELECT subject_id, sourceName,
       count(*) AS records,
       count(DISTINCT type) AS types,
       count(DISTINCT device) AS device_variants,
       min(utc_ts) AS first_start,
       max(utc_ts) AS last_start
FROM utc_records
GROUP BY subject_id, sourceName
