-- Per table: rows and rows beyond the first copy of each distinct whole row.
SELECT 'adt' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adt)) AS duplicate_rows FROM adt
UNION ALL
SELECT 'hospitalization' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hospitalization)) AS duplicate_rows FROM hospitalization
UNION ALL
SELECT 'labs' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labs)) AS duplicate_rows FROM labs
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medication_admin_continuous)) AS duplicate_rows FROM medication_admin_continuous
UNION ALL
SELECT 'microbiology_culture' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM microbiology_culture)) AS duplicate_rows FROM microbiology_culture
UNION ALL
SELECT 'patient' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS duplicate_rows FROM patient
UNION ALL
SELECT 'patient_assessments' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_assessments)) AS duplicate_rows FROM patient_assessments
UNION ALL
SELECT 'patient_position' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_position)) AS duplicate_rows FROM patient_position
UNION ALL
SELECT 'respiratory_support' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM respiratory_support)) AS duplicate_rows FROM respiratory_support
UNION ALL
SELECT 'vitals' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vitals)) AS duplicate_rows FROM vitals
