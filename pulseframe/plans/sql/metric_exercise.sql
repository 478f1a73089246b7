WITH {metric_rows}
SELECT subject_id, "timestamp", value, week, day, dayOfWeek, hourOfDay, dateMinute, dateHour,
       dateDay, type, device
FROM kept WHERE table_name = 'exercise'
