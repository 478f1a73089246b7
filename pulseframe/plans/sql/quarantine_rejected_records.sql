WITH {metric_rows}
SELECT table_name, subject_id, export_id, start_text AS startDate, value_text AS value,
       "timestamp", value AS value_number, list_sort(failed_rules) AS failed_rules
FROM candidates WHERE len(failed_rules) > 0
