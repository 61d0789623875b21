-- Stays ending after the same patient's next stay begins, in a different location (adjacent rows only).
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (in_dttm AT TIME ZONE 'UTC' AS in_dttm, out_dttm AT TIME ZONE 'UTC' AS out_dttm, next_in_dttm AT TIME ZONE 'UTC' AS next_in_dttm) FROM (
  WITH p AS (
    SELECT DISTINCT hospitalization_id, patient_id FROM hospitalization
    WHERE hospitalization_id IS NOT NULL AND patient_id IS NOT NULL
  ), a AS (
    SELECT p.patient_id, adt.location_name, adt.location_category, adt.in_dttm, adt.out_dttm
    FROM adt JOIN p ON adt.hospitalization_id = p.hospitalization_id
  ), w AS (
    SELECT *,
           lead(location_name) OVER o AS next_location_name,
           lead(location_category) OVER o AS next_location_category,
           lead(in_dttm) OVER o AS next_in_dttm,
           lead(1) OVER o AS has_next
    FROM a
    WINDOW o AS (PARTITION BY patient_id ORDER BY in_dttm ASC NULLS LAST, out_dttm ASC NULLS LAST,
                 location_name ASC NULLS LAST, location_category ASC NULLS LAST)
  )
  SELECT patient_id, location_name, location_category, next_location_name, next_location_category,
         in_dttm, out_dttm, next_in_dttm
  FROM w
  WHERE has_next IS NOT NULL AND out_dttm > next_in_dttm
    AND location_name IS DISTINCT FROM next_location_name
)
