WITH {metric_rows},
sleep_rows AS (
  SELECT u.*,
         regexp_extract(u.endDate,
           '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?(?: ?([+-])(\d{2}):?(\d{2}))?$',
           ['w', 'f', 's', 'hh', 'mm']) AS q
  FROM utc_records u WHERE type = 'HKCategoryTypeIdentifierSleepAnalysis'
),
intervals AS (
  SELECT subject_id,
         CASE WHEN starts_with(value, 'HKCategoryValueSleepAnalysisAsleep') THEN 'asleep'
              WHEN value = 'HKCategoryValueSleepAnalysisInBed' THEN 'in_bed' END AS kind,
         utc_ts AS s,
         TRY_CAST(NULLIF(q.w, '') AS TIMESTAMP)
           - to_seconds(CASE q.s WHEN '-' THEN -1 WHEN '+' THEN 1 ELSE 0 END
                        * (COALESCE(TRY_CAST(q.hh AS INTEGER), 0) * 3600
                           + COALESCE(TRY_CAST(q.mm AS INTEGER), 0) * 60)) AS e
  FROM sleep_rows
),
nights AS (
  SELECT *, CAST(timezone('America/New_York', e AT TIME ZONE 'UTC') - INTERVAL 12 HOUR AS DATE) AS night
  FROM intervals
  WHERE kind IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e > s
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, night, kind ORDER BY s, e) AS rn FROM nights
),
reach AS (
  SELECT *, max(e) OVER (PARTITION BY subject_id, night, kind ORDER BY rn
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ordered
),
islands AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY subject_id, night, kind ORDER BY rn ROWS UNBOUNDED PRECEDING) AS island
  FROM reach
),
lengths AS (
  SELECT subject_id, night, kind, date_diff('second', min(s), max(e)) AS secs
  FROM islands GROUP BY subject_id, night, kind, island
)
SELECT subject_id, night,
       COALESCE(sum(secs) FILTER (WHERE kind = 'asleep'), 0) / 60.0 AS asleep_minutes,
       COALESCE(sum(secs) FILTER (WHERE kind = 'in_bed'), 0) / 60.0 AS in_bed_minutes
FROM lengths GROUP BY subject_id, night
