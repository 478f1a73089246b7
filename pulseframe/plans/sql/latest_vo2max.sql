WITH {metric_rows},
v AS (SELECT * FROM kept WHERE table_name = 'VO2Max'),
ranked AS (
  SELECT subject_id, "timestamp", value,
         row_number() OVER (PARTITION BY subject_id ORDER BY "timestamp" DESC, value DESC) AS rn,
         COUNT(*) OVER (PARTITION BY subject_id) AS readings,
         MAX(value) OVER (PARTITION BY subject_id) AS best_value
  FROM v
)
SELECT subject_id, "timestamp", value, readings, best_value FROM ranked WHERE rn = 1
