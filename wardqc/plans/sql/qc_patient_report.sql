-- Findings of the patient suite: one row per check with its count and pass/warn status.
SELECT 'patient' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM patient) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('patient_id', 'string'), ('race_name', 'string'), ('race_category', 'string'), ('ethnicity_name', 'string'), ('ethnicity_category', 'string'), ('sex_name', 'string'), ('sex_category', 'string'), ('birth_date', 'timestamp'), ('death_dttm', 'timestamp'), ('language_name', 'string'), ('language_category', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'patient') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('patient_id'), ('race_name'), ('race_category'), ('ethnicity_name'), ('ethnicity_category'), ('sex_name'), ('sex_category'), ('birth_date'), ('death_dttm'), ('language_name'), ('language_category')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'patient')) AS n
  UNION ALL
  SELECT 4 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'patient' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE patient_id IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'race_name' AS column_name, count(*) FILTER (WHERE race_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE race_name IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'race_category' AS column_name, count(*) FILTER (WHERE race_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE race_category IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'ethnicity_name' AS column_name, count(*) FILTER (WHERE ethnicity_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE ethnicity_name IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'ethnicity_category' AS column_name, count(*) FILTER (WHERE ethnicity_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE ethnicity_category IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'sex_name' AS column_name, count(*) FILTER (WHERE sex_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE sex_name IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'sex_category' AS column_name, count(*) FILTER (WHERE sex_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE sex_category IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'birth_date' AS column_name, count(*) FILTER (WHERE birth_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE birth_date IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'death_dttm' AS column_name, count(*) FILTER (WHERE death_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE death_dttm IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'language_name' AS column_name, count(*) FILTER (WHERE language_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE language_name IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'language_category' AS column_name, count(*) FILTER (WHERE language_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE language_category IS NULL) / count(*) END AS missing_pct FROM patient) WHERE missing_count > 0) AS n
) f
