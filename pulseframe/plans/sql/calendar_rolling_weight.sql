WITH {metric_rows},
daily AS (
  SELECT subject_id, dateDay, AVG(value) AS weight
  FROM kept WHERE table_name = 'bodymass'
  GROUP BY subject_id, dateDay
)
SELECT subject_id, dateDay, weight,
       AVG(weight) OVER w AS rolling_weight,
       CAST(COUNT(*) OVER w AS INTEGER) AS days_in_window
FROM daily
WINDOW w AS (PARTITION BY subject_id ORDER BY dateDay
             RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING)
