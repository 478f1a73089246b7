WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY subject_id ORDER BY landed_at DESC, export_id DESC) AS rn,
         count(*) OVER (PARTITION BY subject_id) AS exports
  FROM exports
)
SELECT subject_id, export_id, locale, NULLIF(date_of_birth, '') AS date_of_birth, biological_sex,
       blood_type, skin_type, cardio_medications, exports
FROM ranked WHERE rn = 1
