-- Per table: rows and exact distinct non-null patient and stay ids.
SELECT 'adt' AS table_name, count(*) AS rows, NULL::BIGINT AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM adt
UNION ALL
SELECT 'hospitalization' AS table_name, count(*) AS rows, count(DISTINCT patient_id) AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM hospitalization
UNION ALL
SELECT 'labs' AS table_name, count(*) AS rows, NULL::BIGINT AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM labs
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, count(*) AS rows, NULL::BIGINT AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM medication_admin_continuous
UNION ALL
SELECT 'microbiology_culture' AS table_name, count(*) AS rows, NULL::BIGINT AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM microbiology_culture
UNION ALL
SELECT 'patient' AS table_name, count(*) AS rows, count(DISTINCT patient_id) AS distinct_patients, NULL::BIGINT AS distinct_hospitalizations FROM patient
UNION ALL
SELECT 'patient_assessments' AS table_name, count(*) AS rows, NULL::BIGINT AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM patient_assessments
UNION ALL
SELECT 'patient_position' AS table_name, count(*) AS rows, count(DISTINCT patient_id) AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM patient_position
UNION ALL
SELECT 'respiratory_support' AS table_name, count(*) AS rows, NULL::BIGINT AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM respiratory_support
UNION ALL
SELECT 'vitals' AS table_name, count(*) AS rows, NULL::BIGINT AS distinct_patients, count(DISTINCT hospitalization_id) AS distinct_hospitalizations FROM vitals
