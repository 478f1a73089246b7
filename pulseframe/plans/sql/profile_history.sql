WITH profiles AS (
  SELECT subject_id, export_id, landed_at, NULLIF(date_of_birth, '') AS date_of_birth,
         biological_sex, blood_type, skin_type, cardio_medications
  FROM exports
),
compared AS (
  SELECT *,
         row_number() OVER w AS rn,
         lag(date_of_birth) OVER w AS p_dob, lag(biological_sex) OVER w AS p_sex,
         lag(blood_type) OVER w AS p_blood, lag(skin_type) OVER w AS p_skin,
         lag(cardio_medications) OVER w AS p_med
  FROM profiles
  WINDOW w AS (PARTITION BY subject_id ORDER BY landed_at, export_id)
),
starts AS (
  SELECT * FROM compared
  WHERE rn = 1 OR date_of_birth IS DISTINCT FROM p_dob OR biological_sex IS DISTINCT FROM p_sex
     OR blood_type IS DISTINCT FROM p_blood OR skin_type IS DISTINCT FROM p_skin
     OR cardio_medications IS DISTINCT FROM p_med
)
SELECT subject_id, export_id, date_of_birth, biological_sex, blood_type, skin_type,
       cardio_medications, landed_at AS valid_from,
       lead(landed_at) OVER v AS valid_to,
       lead(landed_at) OVER v IS NULL AS is_current
FROM starts
WINDOW v AS (PARTITION BY subject_id ORDER BY landed_at, export_id)
