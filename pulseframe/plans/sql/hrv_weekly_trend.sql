WITH {metric_rows},
weekly AS (
  SELECT subject_id, CAST(isoyear("timestamp") AS INTEGER) AS iso_year, CAST(week("timestamp") AS INTEGER) AS iso_week,
         COUNT(*) AS samples, AVG(value) AS mean_ms
  FROM kept WHERE table_name = 'heartratevariability'
  GROUP BY ALL
)
SELECT *, mean_ms - LAG(mean_ms) OVER (PARTITION BY subject_id ORDER BY iso_year, iso_week) AS change_ms
FROM weekly
