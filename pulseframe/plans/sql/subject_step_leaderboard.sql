WITH {metric_rows},
weekly AS (
  SELECT subject_id, CAST(isoyear("timestamp") AS INTEGER) AS iso_year, CAST(week("timestamp") AS INTEGER) AS iso_week,
         SUM(value) AS steps
  FROM kept WHERE table_name = 'stepcount'
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY steps DESC, subject_id) AS INTEGER) AS rank
  FROM weekly
)
SELECT iso_year, iso_week, rank, subject_id, steps FROM ranked WHERE rank <= 10
