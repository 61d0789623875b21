-- Per loaded table: all rows and the number of columns as read.
SELECT 'adt' AS table_name, (SELECT count(*) FROM adt) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'adt')::INTEGER AS n_columns
UNION ALL
SELECT 'hospitalization' AS table_name, (SELECT count(*) FROM hospitalization) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'hospitalization')::INTEGER AS n_columns
UNION ALL
SELECT 'labs' AS table_name, (SELECT count(*) FROM labs) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'labs')::INTEGER AS n_columns
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, (SELECT count(*) FROM medication_admin_continuous) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'medication_admin_continuous')::INTEGER AS n_columns
UNION ALL
SELECT 'microbiology_culture' AS table_name, (SELECT count(*) FROM microbiology_culture) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'microbiology_culture')::INTEGER AS n_columns
UNION ALL
SELECT 'patient' AS table_name, (SELECT count(*) FROM patient) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient')::INTEGER AS n_columns
UNION ALL
SELECT 'patient_assessments' AS table_name, (SELECT count(*) FROM patient_assessments) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient_assessments')::INTEGER AS n_columns
UNION ALL
SELECT 'patient_position' AS table_name, (SELECT count(*) FROM patient_position) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient_position')::INTEGER AS n_columns
UNION ALL
SELECT 'respiratory_support' AS table_name, (SELECT count(*) FROM respiratory_support) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'respiratory_support')::INTEGER AS n_columns
UNION ALL
SELECT 'vitals' AS table_name, (SELECT count(*) FROM vitals) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'vitals')::INTEGER AS n_columns
UNION ALL
SELECT 'outlier_thresholds' AS table_name, (SELECT count(*) FROM outlier_thresholds) AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'outlier_thresholds')::INTEGER AS n_columns
