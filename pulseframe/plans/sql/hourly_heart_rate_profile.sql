WITH {metric_rows}
SELECT subject_id, CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day, strftime("timestamp", '%a') AS dayOfWeek,
       CAST(hour("timestamp") AS INTEGER) AS hour, COUNT(*) AS samples, AVG(value) AS avg_bpm, MAX(value) AS max_bpm
FROM kept WHERE table_name = 'heartrate'
GROUP BY ALL
