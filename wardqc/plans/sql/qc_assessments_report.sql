-- Findings of the patient_assessments suite: one row per check with its count and pass/warn status.
SELECT 'patient_assessments' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM patient_assessments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_assessments)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id', 'string'), ('recorded_dttm', 'timestamp'), ('assessment_name', 'string'), ('assessment_category', 'string'), ('assessment_group', 'string'), ('numerical_value', 'double'), ('categorical_value', 'string'), ('text_value', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'patient_assessments') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id'), ('recorded_dttm'), ('assessment_name'), ('assessment_category'), ('assessment_group'), ('numerical_value'), ('categorical_value'), ('text_value')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'patient_assessments')) AS n
  UNION ALL
  SELECT 4 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'patient_assessments' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM patient_assessments
UNION ALL
SELECT 'patient_assessments' AS table_name, 'recorded_dttm' AS column_name, count(*) FILTER (WHERE recorded_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE recorded_dttm IS NULL) / count(*) END AS missing_pct FROM patient_assessments
UNION ALL
SELECT 'patient_assessments' AS table_name, 'assessment_name' AS column_name, count(*) FILTER (WHERE assessment_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE assessment_name IS NULL) / count(*) END AS missing_pct FROM patient_assessments
UNION ALL
SELECT 'patient_assessments' AS table_name, 'assessment_category' AS column_name, count(*) FILTER (WHERE assessment_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE assessment_category IS NULL) / count(*) END AS missing_pct FROM patient_assessments
UNION ALL
SELECT 'patient_assessments' AS table_name, 'assessment_group' AS column_name, count(*) FILTER (WHERE assessment_group IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE assessment_group IS NULL) / count(*) END AS missing_pct FROM patient_assessments
UNION ALL
SELECT 'patient_assessments' AS table_name, 'numerical_value' AS column_name, count(*) FILTER (WHERE numerical_value IS NULL OR isnan(numerical_value)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE numerical_value IS NULL OR isnan(numerical_value)) / count(*) END AS missing_pct FROM patient_assessments
UNION ALL
SELECT 'patient_assessments' AS table_name, 'categorical_value' AS column_name, count(*) FILTER (WHERE categorical_value IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE categorical_value IS NULL) / count(*) END AS missing_pct FROM patient_assessments
UNION ALL
SELECT 'patient_assessments' AS table_name, 'text_value' AS column_name, count(*) FILTER (WHERE text_value IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE text_value IS NULL) / count(*) END AS missing_pct FROM patient_assessments) WHERE missing_count > 0) AS n
) f
