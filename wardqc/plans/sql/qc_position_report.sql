-- Findings of the patient_position suite: one row per check with its count and pass/warn status.
SELECT 'patient_position' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM patient_position) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_position)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('patient_id', 'string'), ('hospitalization_id', 'string'), ('recorded_dttm', 'timestamp'), ('position_name', 'string'), ('position_category', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'patient_position') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('patient_id'), ('hospitalization_id'), ('recorded_dttm'), ('position_name'), ('position_category')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'patient_position')) AS n
  UNION ALL
  SELECT 4 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'patient_position' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE patient_id IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'recorded_dttm' AS column_name, count(*) FILTER (WHERE recorded_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE recorded_dttm IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'position_name' AS column_name, count(*) FILTER (WHERE position_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE position_name IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'position_category' AS column_name, count(*) FILTER (WHERE position_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE position_category IS NULL) / count(*) END AS missing_pct FROM patient_position) WHERE missing_count > 0) AS n
) f
