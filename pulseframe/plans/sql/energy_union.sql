WITH {metric_rows}
SELECT subject_id, "timestamp", value, unit, dateMinute, dateHour, dateDay, week, day, dayOfWeek,
       hourOfDay, type, device, value AS kcal
FROM kept WHERE table_name IN ('ActiveEnergyBurned', 'BasalEnergyBurned')
