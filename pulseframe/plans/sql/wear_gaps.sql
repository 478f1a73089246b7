WITH {metric_rows},
hr_days AS (
  SELECT DISTINCT subject_id, CAST(dateDay AS DATE) AS d FROM kept WHERE table_name = 'heartrate'
),
following AS (
  SELECT subject_id, d, lead(d) OVER (PARTITION BY subject_id ORDER BY d) AS nd FROM hr_days
)
SELECT subject_id, d + 1 AS gap_start, nd - 1 AS gap_end, CAST(nd - d - 1 AS INTEGER) AS days
FROM following WHERE nd - d > 1
