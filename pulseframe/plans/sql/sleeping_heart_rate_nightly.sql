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
samples AS (
  SELECT row_number() OVER () AS sample, subject_id, utc_ts, value FROM kept WHERE table_name = 'heartrate'
),
asleep AS (
  SELECT DISTINCT n.subject_id, n.night, p.sample, p.value
  FROM nights n JOIN samples p ON n.subject_id = p.subject_id AND p.utc_ts >= n.s AND p.utc_ts < n.e
  WHERE n.kind = 'asleep'
)
SELECT subject_id, night, count(*) AS samples, min(value) AS lowest_bpm, avg(value) AS mean_bpm
FROM asleep GROUP BY subject_id, night
