WITH {metric_rows},
counts AS (SELECT table_name, unit, CAST(count(*) AS BIGINT) AS records FROM kept GROUP BY table_name, unit)
SELECT table_name, unit, records,
       records / sum(records) OVER (PARTITION BY table_name) AS share,
       row_number() OVER (PARTITION BY table_name ORDER BY records DESC, unit ASC NULLS LAST) = 1 AS dominant
FROM counts
