-- Shared definitions: every raw record of a registered type with its derived metric columns
-- and the sorted names of the rules of its table that it breaks. The registry's fourteen rows
-- are written out as they are shipped.
registry_rows(table_name, source_name) AS (
  VALUES
    ('heartratevariability', 'HKQuantityTypeIdentifierHeartRateVariabilitySDNN'),
    ('environment_audio', 'HKQuantityTypeIdentifierEnvironmentalAudioExposure'),
    ('ActiveEnergyBurned', 'HKQuantityTypeIdentifierActiveEnergyBurned'),
    ('BasalEnergyBurned', 'HKQuantityTypeIdentifierBasalEnergyBurned'),
    ('headphone_audio', 'HKQuantityTypeIdentifierHeadphoneAudioExposure'),
    ('heartrate', 'HKQuantityTypeIdentifierHeartRate'),
    ('sleep', 'HKCategoryTypeIdentifierSleepAnalysis'),
    ('stepcount', 'HKQuantityTypeIdentifierStepCount'),
    ('bodymass', 'HKQuantityTypeIdentifierBodyMass'),
    ('VO2Max', 'HKQuantityTypeIdentifierVO2Max'),
    ('exercise', 'HKQuantityTypeIdentifierAppleExerciseTime'),
    ('respiratory_rate', 'HKQuantityTypeIdentifierRespiratoryRate'),
    ('oxygen_saturation', 'HKQuantityTypeIdentifierOxygenSaturation'),
    ('resting_heartrate', 'HKQuantityTypeIdentifierRestingHeartRate')
),
parsed_records AS (
  SELECT h.*,
         regexp_extract(h.startDate,
           '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?(?: ?([+-])(\d{2}):?(\d{2}))?$',
           ['w', 'f', 's', 'hh', 'mm']) AS p
  FROM health_records h
),
utc_records AS (
  SELECT *,
         TRY_CAST(NULLIF(p.w, '') AS TIMESTAMP)
           - to_seconds(CASE p.s WHEN '-' THEN -1 WHEN '+' THEN 1 ELSE 0 END
                        * (COALESCE(TRY_CAST(p.hh AS INTEGER), 0) * 3600
                           + COALESCE(TRY_CAST(p.mm AS INTEGER), 0) * 60)) AS utc_ts
  FROM parsed_records
),
typed_records AS (
  SELECT r.table_name, u.subject_id, u.export_id, u.type AS source_type,
         u.startDate AS start_text, u.value AS value_text, u.utc_ts,
         timezone('America/New_York', u.utc_ts AT TIME ZONE 'UTC') AS "timestamp",
         TRY_CAST(u.value AS DOUBLE) AS value, u.unit, u.device,
         regexp_replace(u.type, 'HKQuantityTypeIdentifier|HKCategoryTypeIdentifier', '', 'g') AS type
  FROM utc_records u JOIN registry_rows r ON u.type = r.source_name
),
candidates AS (
  SELECT t.*,
         date_trunc('minute', "timestamp") AS dateMinute,
         date_trunc('hour', "timestamp") AS dateHour,
         date_trunc('day', "timestamp") AS dateDay,
         CAST(week("timestamp") AS INTEGER) AS week,
         CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day,
         strftime("timestamp", '%a') AS dayOfWeek,
         CAST(hour("timestamp") AS VARCHAR) AS hourOfDay,
         CASE
           WHEN table_name = 'heartrate' THEN list_filter([
             CASE WHEN NOT COALESCE(value > 45, false) THEN 'above resting floor' END,
             CASE WHEN NOT COALESCE(value < 200, false) THEN 'below ceiling' END,
             CASE WHEN "timestamp" IS NULL THEN 'timestamp present' END], lambda x: x IS NOT NULL)
           WHEN table_name = 'oxygen_saturation' THEN list_filter([
             CASE WHEN "timestamp" IS NULL THEN 'timestamp present' END], lambda x: x IS NOT NULL)
           WHEN table_name = 'resting_heartrate' THEN list_filter([
             CASE WHEN NOT COALESCE(value BETWEEN 25 AND 150, false) THEN 'plausible resting' END,
             CASE WHEN "timestamp" IS NULL THEN 'timestamp present' END], lambda x: x IS NOT NULL)
           ELSE list_filter([
             CASE WHEN "timestamp" IS NULL THEN 'timestamp present' END,
             CASE WHEN value IS NULL THEN 'value present' END], lambda x: x IS NOT NULL)
         END AS failed_rules
  FROM typed_records t
),
kept AS (
  SELECT * FROM candidates WHERE len(failed_rules) = 0
)
