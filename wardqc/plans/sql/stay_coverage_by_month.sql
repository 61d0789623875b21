-- Per UTC month of admission and event table: stays, those with rows, and their rows.
WITH stays AS (
  SELECT hospitalization_id, date_trunc('month', min(admission_dttm) AT TIME ZONE 'UTC')::DATE AS admission_month
  FROM hospitalization GROUP BY hospitalization_id HAVING min(admission_dttm) IS NOT NULL
), events AS (
  SELECT 'adt' AS table_name, hospitalization_id FROM adt
  UNION ALL SELECT 'vitals' AS table_name, hospitalization_id FROM vitals
  UNION ALL SELECT 'labs' AS table_name, hospitalization_id FROM labs
  UNION ALL SELECT 'respiratory_support' AS table_name, hospitalization_id FROM respiratory_support
  UNION ALL SELECT 'medication_admin_continuous' AS table_name, hospitalization_id FROM medication_admin_continuous
  UNION ALL SELECT 'patient_assessments' AS table_name, hospitalization_id FROM patient_assessments
  UNION ALL SELECT 'patient_position' AS table_name, hospitalization_id FROM patient_position
  UNION ALL SELECT 'microbiology_culture' AS table_name, hospitalization_id FROM microbiology_culture
), per_stay AS (
  SELECT table_name, hospitalization_id, count(*) AS n FROM events GROUP BY ALL
)
SELECT s.admission_month, t.table_name, count(*) AS stays, count(n) AS covered_stays,
       100.0 * count(n) / count(*) AS covered_pct, coalesce(sum(n), 0)::BIGINT AS event_rows
FROM stays s CROSS JOIN (SELECT DISTINCT table_name FROM events) t
LEFT JOIN per_stay p ON p.hospitalization_id = s.hospitalization_id AND p.table_name = t.table_name
GROUP BY ALL
