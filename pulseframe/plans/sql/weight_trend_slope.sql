WITH {metric_rows},
daily AS (
  SELECT subject_id, CAST(dateDay AS DATE) AS d, avg(value) AS w
  FROM kept WHERE table_name = 'bodymass'
  GROUP BY subject_id, CAST(dateDay AS DATE)
),
numbered AS (
  SELECT *, CAST(d - DATE '1970-01-01' AS DOUBLE) AS x FROM daily
)
SELECT subject_id, count(*) AS days, min(d) AS first_day, max(d) AS last_day,
       regr_slope(w, x) * 7 AS slope_per_week,
       avg(w) + regr_slope(w, x) * (min(x) - avg(x)) AS intercept_first
FROM numbered GROUP BY subject_id HAVING count(*) >= 2
