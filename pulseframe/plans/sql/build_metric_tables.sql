WITH {metric_rows}
SELECT table_name, subject_id, "timestamp", value,
       CASE WHEN table_name = 'exercise' THEN NULL ELSE unit END AS unit,
       dateMinute, dateHour, dateDay, week, day, dayOfWeek, hourOfDay, type, device
FROM kept
