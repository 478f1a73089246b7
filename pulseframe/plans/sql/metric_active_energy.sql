WITH {metric_rows}
SELECT subject_id, "timestamp", value, unit, dateMinute, dateHour, dateDay, week, day, dayOfWeek,
       hourOfDay, type, device
FROM kept WHERE table_name = 'ActiveEnergyBurned'
