WITH {metric_rows},
active AS (
  SELECT subject_id, "timestamp" AS ts, value FROM kept WHERE table_name = 'heartrate' AND value >= 100
),
flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR date_diff('second', lag(ts) OVER w, ts) > 300
                 THEN 1 ELSE 0 END AS starts
  FROM active WINDOW w AS (PARTITION BY subject_id ORDER BY ts)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY subject_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
)
SELECT subject_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS samples,
       avg(value) AS avg_bpm, max(value) AS max_bpm,
       date_diff('second', min(ts), max(ts)) AS duration_s
FROM numbered GROUP BY subject_id, session HAVING count(*) >= 5
