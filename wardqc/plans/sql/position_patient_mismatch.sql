-- Position rows with no patient id, no known stay, or a patient id other than the stay's.
WITH k AS (
  SELECT hospitalization_id, list(DISTINCT patient_id) AS ids FROM hospitalization
  WHERE hospitalization_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY hospitalization_id
)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE p.patient_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE k.hospitalization_id IS NULL) AS unmatched_rows,
       count(*) FILTER (WHERE k.hospitalization_id IS NOT NULL AND p.patient_id IS NOT NULL
                        AND NOT list_contains(k.ids, p.patient_id)) AS disagreeing_rows
FROM patient_position p LEFT JOIN k ON p.hospitalization_id = k.hospitalization_id
