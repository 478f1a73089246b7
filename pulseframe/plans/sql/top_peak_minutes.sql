WITH {metric_rows},
minutes AS (
  SELECT subject_id, dateMinute,
         round(avg(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avgBpm,
         round(max(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS maxBpm
  FROM kept WHERE table_name = 'heartrate'
  GROUP BY subject_id, dateMinute
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY maxBpm DESC, dateMinute DESC) AS INTEGER) AS rank
  FROM minutes
)
SELECT subject_id, rank, dateMinute, maxBpm, avgBpm,
       CAST(CASE WHEN avgBpm <= 132 THEN 1 WHEN avgBpm <= 143 THEN 2 WHEN avgBpm <= 155 THEN 3
                 WHEN avgBpm <= 166 THEN 4 ELSE 5 END AS INTEGER) AS hrZone
FROM ranked WHERE rank <= 10
