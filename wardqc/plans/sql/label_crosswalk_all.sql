-- Per table, name column and normalised site label: the standard label that most of its rows carry.
WITH named AS (
  SELECT 'adt' AS table_name, 'location_name' AS name_column, location_name AS name, location_category AS category FROM adt WHERE location_name IS NOT NULL
  UNION ALL SELECT 'hospitalization' AS table_name, 'admission_type_name' AS name_column, admission_type_name AS name, admission_type_category AS category FROM hospitalization WHERE admission_type_name IS NOT NULL
  UNION ALL SELECT 'hospitalization' AS table_name, 'discharge_name' AS name_column, discharge_name AS name, discharge_category AS category FROM hospitalization WHERE discharge_name IS NOT NULL
  UNION ALL SELECT 'labs' AS table_name, 'lab_order_name' AS name_column, lab_order_name AS name, lab_order_category AS category FROM labs WHERE lab_order_name IS NOT NULL
  UNION ALL SELECT 'labs' AS table_name, 'lab_name' AS name_column, lab_name AS name, lab_category AS category FROM labs WHERE lab_name IS NOT NULL
  UNION ALL SELECT 'labs' AS table_name, 'lab_specimen_name' AS name_column, lab_specimen_name AS name, lab_specimen_category AS category FROM labs WHERE lab_specimen_name IS NOT NULL
  UNION ALL SELECT 'medication_admin_continuous' AS table_name, 'med_name' AS name_column, med_name AS name, med_category AS category FROM medication_admin_continuous WHERE med_name IS NOT NULL
  UNION ALL SELECT 'medication_admin_continuous' AS table_name, 'med_route_name' AS name_column, med_route_name AS name, med_route_category AS category FROM medication_admin_continuous WHERE med_route_name IS NOT NULL
  UNION ALL SELECT 'medication_admin_continuous' AS table_name, 'mar_action_name' AS name_column, mar_action_name AS name, mar_action_category AS category FROM medication_admin_continuous WHERE mar_action_name IS NOT NULL
  UNION ALL SELECT 'microbiology_culture' AS table_name, 'fluid_name' AS name_column, fluid_name AS name, fluid_category AS category FROM microbiology_culture WHERE fluid_name IS NOT NULL
  UNION ALL SELECT 'microbiology_culture' AS table_name, 'component_name' AS name_column, component_name AS name, component_category AS category FROM microbiology_culture WHERE component_name IS NOT NULL
  UNION ALL SELECT 'microbiology_culture' AS table_name, 'organism_name' AS name_column, organism_name AS name, organism_category AS category FROM microbiology_culture WHERE organism_name IS NOT NULL
  UNION ALL SELECT 'patient' AS table_name, 'race_name' AS name_column, race_name AS name, race_category AS category FROM patient WHERE race_name IS NOT NULL
  UNION ALL SELECT 'patient' AS table_name, 'ethnicity_name' AS name_column, ethnicity_name AS name, ethnicity_category AS category FROM patient WHERE ethnicity_name IS NOT NULL
  UNION ALL SELECT 'patient' AS table_name, 'sex_name' AS name_column, sex_name AS name, sex_category AS category FROM patient WHERE sex_name IS NOT NULL
  UNION ALL SELECT 'patient' AS table_name, 'language_name' AS name_column, language_name AS name, language_category AS category FROM patient WHERE language_name IS NOT NULL
  UNION ALL SELECT 'patient_assessments' AS table_name, 'assessment_name' AS name_column, assessment_name AS name, assessment_category AS category FROM patient_assessments WHERE assessment_name IS NOT NULL
  UNION ALL SELECT 'patient_position' AS table_name, 'position_name' AS name_column, position_name AS name, position_category AS category FROM patient_position WHERE position_name IS NOT NULL
  UNION ALL SELECT 'respiratory_support' AS table_name, 'device_name' AS name_column, device_name AS name, device_category AS category FROM respiratory_support WHERE device_name IS NOT NULL
  UNION ALL SELECT 'respiratory_support' AS table_name, 'mode_name' AS name_column, mode_name AS name, mode_category AS category FROM respiratory_support WHERE mode_name IS NOT NULL
  UNION ALL SELECT 'vitals' AS table_name, 'vital_name' AS name_column, vital_name AS name, vital_category AS category FROM vitals WHERE vital_name IS NOT NULL
), counts AS (
  SELECT table_name, name_column, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g')) AS label, category, count(*) AS n
  FROM named GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, name_column, label ORDER BY category IS NULL, n DESC, category) AS place FROM counts
)
SELECT table_name, name_column, label, max(category) FILTER (WHERE place = 1) AS category, sum(n)::BIGINT AS label_rows,
       coalesce(sum(n) FILTER (WHERE place = 1 AND category IS NOT NULL), 0)::BIGINT AS agreeing_rows,
       coalesce(sum(n) FILTER (WHERE place > 1 AND category IS NOT NULL), 0)::BIGINT AS conflicting_rows,
       coalesce(sum(n) FILTER (WHERE category IS NULL), 0)::BIGINT AS unmapped_rows
FROM ranked GROUP BY table_name, name_column, label
