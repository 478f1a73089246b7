WITH {metric_rows},
per_table AS (
  SELECT table_name, CAST(count(*) FILTER (WHERE len(failed_rules) > 0) AS BIGINT) AS violations
  FROM candidates GROUP BY table_name
),
broken AS (
  SELECT table_name, list_sort(list(DISTINCT rule)) AS failed_rules
  FROM (SELECT table_name, unnest(failed_rules) AS rule FROM candidates)
  GROUP BY table_name
)
SELECT r.table_name, COALESCE(p.violations, 0) AS violations, COALESCE(p.violations, 0) = 0 AS published,
       COALESCE(b.failed_rules, []::VARCHAR[]) AS failed_rules
FROM registry_rows r LEFT JOIN per_table p USING (table_name) LEFT JOIN broken b USING (table_name)
