WITH {metric_rows},
sides AS (
  SELECT subject_id, dateDay,
         SUM(value) FILTER (WHERE table_name = 'ActiveEnergyBurned') AS active_kcal,
         SUM(value) FILTER (WHERE table_name = 'BasalEnergyBurned') AS basal_kcal
  FROM kept WHERE table_name IN ('ActiveEnergyBurned', 'BasalEnergyBurned')
  GROUP BY subject_id, dateDay
)
SELECT subject_id, dateDay, active_kcal, basal_kcal,
       COALESCE(active_kcal, 0) + COALESCE(basal_kcal, 0) AS total_kcal
FROM sides
