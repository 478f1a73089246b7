WITH {metric_rows}
SELECT subject_id, CAST(isoyear("timestamp") AS INTEGER) AS iso_year, CAST(week("timestamp") AS INTEGER) AS iso_week,
       COALESCE(SUM(value) FILTER (WHERE table_name = 'stepcount'), 0)::DOUBLE AS steps,
       COALESCE(SUM(value) FILTER (WHERE table_name = 'exercise'), 0)::DOUBLE AS exercise_minutes,
       COALESCE(SUM(value) FILTER (WHERE table_name = 'ActiveEnergyBurned'), 0)::DOUBLE AS active_kcal,
       COUNT(DISTINCT dateDay) AS active_days
FROM kept WHERE table_name IN ('stepcount', 'exercise', 'ActiveEnergyBurned')
GROUP BY ALL
