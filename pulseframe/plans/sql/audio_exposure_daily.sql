WITH {metric_rows}
SELECT subject_id, dateDay,
       CASE table_name WHEN 'environment_audio' THEN 'environment' ELSE 'headphone' END AS source,
       COUNT(*) AS samples, AVG(value) AS mean_db, MAX(value) AS max_db
FROM kept WHERE table_name IN ('environment_audio', 'headphone_audio')
GROUP BY ALL
