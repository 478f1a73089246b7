WITH {metric_rows},
minutes AS (
  SELECT subject_id, dateMinute,
         round(avg(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avgBpm
  FROM kept WHERE table_name = 'heartrate'
  GROUP BY subject_id, dateMinute
),
baseline AS (
  SELECT subject_id, hour(dateMinute) AS h, avg(avgBpm) AS baseline_mean,
         stddev_pop(avgBpm) AS baseline_std, count(*) AS n
  FROM minutes GROUP BY subject_id, hour(dateMinute)
)
SELECT m.subject_id, m.dateMinute, m.avgBpm, b.baseline_mean, b.baseline_std,
       (m.avgBpm - b.baseline_mean) / b.baseline_std AS z
FROM minutes m JOIN baseline b ON m.subject_id = b.subject_id AND hour(m.dateMinute) = b.h
WHERE b.n >= 30 AND b.baseline_std > 0 AND abs(m.avgBpm - b.baseline_mean) > 3 * b.baseline_std
