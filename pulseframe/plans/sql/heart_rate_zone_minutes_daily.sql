WITH {metric_rows},
minutes AS (
  SELECT subject_id, dateMinute, round(avg(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avgBpm
  FROM kept WHERE table_name = 'heartrate'
  GROUP BY subject_id, dateMinute
),
zones AS (
  SELECT subject_id, date_trunc('day', dateMinute) AS dateDay,
         CAST(CASE WHEN avgBpm <= 132 THEN 1 WHEN avgBpm <= 143 THEN 2 WHEN avgBpm <= 155 THEN 3
                   WHEN avgBpm <= 166 THEN 4 ELSE 5 END AS INTEGER) AS hrZone
  FROM minutes
)
SELECT subject_id, dateDay, hrZone, COUNT(*) AS minutes,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY subject_id, dateDay) AS share
FROM zones GROUP BY subject_id, dateDay, hrZone
