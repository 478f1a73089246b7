WITH {metric_rows},
rules(table_name, rule) AS (
  SELECT table_name, 'timestamp present' FROM registry_rows
  UNION ALL SELECT table_name, 'value present' FROM registry_rows
    WHERE table_name NOT IN ('heartrate', 'oxygen_saturation', 'resting_heartrate')
  UNION ALL SELECT 'heartrate', 'above resting floor'
  UNION ALL SELECT 'heartrate', 'below ceiling'
  UNION ALL SELECT 'resting_heartrate', 'plausible resting'
),
totals AS (SELECT table_name, count(*) AS total FROM candidates GROUP BY table_name),
fails AS (
  SELECT table_name, rule, count(*) AS failed
  FROM (SELECT table_name, unnest(failed_rules) AS rule FROM candidates)
  GROUP BY table_name, rule
)
SELECT r.table_name, r.rule, CAST(COALESCE(t.total, 0) AS BIGINT) AS total,
       CAST(COALESCE(f.failed, 0) AS BIGINT) AS failed,
       CASE WHEN COALESCE(t.total, 0) > 0 THEN 100.0 * COALESCE(f.failed, 0) / t.total END AS failed_pct
FROM rules r LEFT JOIN totals t USING (table_name) LEFT JOIN fails f USING (table_name, rule)
