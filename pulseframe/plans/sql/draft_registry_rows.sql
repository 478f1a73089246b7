WITH {metric_rows},
unread AS (
  SELECT type, utc_ts, TRY_CAST(value AS DOUBLE) AS v FROM utc_records
  WHERE type NOT IN (SELECT source_name FROM registry_rows)
),
drafts AS (
  SELECT type AS source_name,
         regexp_replace(type, 'HKQuantityTypeIdentifier|HKCategoryTypeIdentifier', '', 'g') AS table_name,
         count(*) AS records,
         count(*) FILTER (WHERE utc_ts IS NOT NULL AND v IS NOT NULL) AS kept,
         min(v) FILTER (WHERE utc_ts IS NOT NULL AND isfinite(v)) AS lowest,
         max(v) FILTER (WHERE utc_ts IS NOT NULL AND isfinite(v)) AS highest
  FROM unread GROUP BY type
)
SELECT source_name, table_name,
       ['timestamp', 'value', 'unit', 'dateMinute', 'dateHour', 'dateDay', 'week', 'day', 'dayOfWeek', 'hourOfDay',
        'type', 'device'] AS "columns",
       MAP {'valid timestamp': 'timestamp IS NOT NULL', 'valid value': 'value IS NOT NULL'} AS rules,
       records, kept, lowest, highest,
       table_name = '' OR lower(table_name) IN (SELECT lower(table_name) FROM registry_rows)
         OR count(*) OVER (PARTITION BY lower(table_name)) > 1 AS name_clash
FROM drafts
