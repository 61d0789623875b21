-- Patient rows with the birth date as a timestamp at 00:00 UTC.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (birth_date AT TIME ZONE 'UTC' AS birth_date, death_dttm AT TIME ZONE 'UTC' AS death_dttm) FROM (
  SELECT patient_id,
         race_name,
         race_category,
         ethnicity_name,
         ethnicity_category,
         sex_name,
         sex_category,
         CAST(birth_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS birth_date,
         death_dttm,
         language_name,
         language_category
  FROM patient
)
