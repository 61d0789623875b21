-- ADT rows with the patient id of their stay; one row per distinct parent pair, unmatched rows once.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (in_dttm AT TIME ZONE 'UTC' AS in_dttm, out_dttm AT TIME ZONE 'UTC' AS out_dttm) FROM (
  WITH p AS (
    SELECT DISTINCT hospitalization_id, patient_id FROM hospitalization
    WHERE hospitalization_id IS NOT NULL AND patient_id IS NOT NULL
  )
  SELECT a.hospitalization_id, a.hospital_id, a.in_dttm, a.out_dttm, a.location_name, a.location_category,
         p.patient_id
  FROM adt a LEFT JOIN p ON a.hospitalization_id = p.hospitalization_id
)
