WITH {metric_rows},
daily AS (
  SELECT subject_id, dateDay, round(min(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS restingBpm
  FROM kept WHERE table_name = 'heartrate'
  GROUP BY subject_id, dateDay
  HAVING avg(value) IS NOT NULL
)
SELECT subject_id, CAST(isoyear(dateDay) AS INTEGER) AS iso_year, CAST(week(dateDay) AS INTEGER) AS iso_week,
       COUNT(*) AS days, MIN(restingBpm) AS min_resting, AVG(restingBpm) AS avg_resting
FROM daily GROUP BY ALL
