WITH {metric_rows}
SELECT export_id, min(subject_id) AS subject_id, count(*) AS rows,
       count(*) FILTER (WHERE utc_ts < landed_at - INTERVAL 604800 SECOND) AS late_7d,
       count(*) FILTER (WHERE utc_ts < landed_at - INTERVAL 2592000 SECOND) AS late_30d,
       count(*) FILTER (WHERE utc_ts IS NULL) AS unreadable,
       min(utc_ts) AS oldest_start,
       max(utc_ts) AS newest_start
FROM utc_records
GROUP BY export_id
