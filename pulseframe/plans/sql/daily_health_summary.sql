WITH {metric_rows},
hr AS (
  SELECT subject_id, dateDay,
         round(min(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS restingBpm,
         round(avg(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avgBpm,
         round(max(value)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS maxBpm
  FROM kept WHERE table_name = 'heartrate' GROUP BY subject_id, dateDay
),
kcal AS (
  SELECT subject_id, dateDay, sum(value) AS dailyKcal
  FROM kept WHERE table_name = 'ActiveEnergyBurned' GROUP BY subject_id, dateDay
),
mass AS (
  SELECT subject_id, dateDay, avg(value) AS weightlb
  FROM kept WHERE table_name = 'bodymass' GROUP BY subject_id, dateDay
),
joined AS (
  SELECT hr.*, kcal.dailyKcal, mass.weightlb
  FROM hr LEFT JOIN kcal USING (subject_id, dateDay) LEFT JOIN mass USING (subject_id, dateDay)
),
rolled AS (
  SELECT *, avg(weightlb) OVER (PARTITION BY subject_id ORDER BY dateDay
                                ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) AS weightlbRolling
  FROM joined
)
SELECT subject_id, dateDay, restingBpm, avgBpm, maxBpm, dailyKcal, weightlb, weightlbRolling
FROM rolled
WHERE avgBpm IS NOT NULL AND NOT isnan(avgBpm) AND dailyKcal IS NOT NULL AND NOT isnan(dailyKcal)
