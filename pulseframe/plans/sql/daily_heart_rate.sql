WITH {metric_rows}
SELECT subject_id, dateDay,
       round(min(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS restingBpm,
       round(avg(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avgBpm,
       round(max(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS maxBpm
FROM kept WHERE table_name = 'heartrate'
GROUP BY subject_id, dateDay
