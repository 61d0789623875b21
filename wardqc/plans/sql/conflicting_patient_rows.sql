-- Patients recorded with more than one distinct row, with their rows and versions.
SELECT patient_id, sum(n)::BIGINT AS rows, count(*) AS versions FROM (
  SELECT *, count(*) AS n FROM patient WHERE patient_id IS NOT NULL GROUP BY ALL
) GROUP BY patient_id HAVING count(*) > 1
