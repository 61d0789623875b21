-- Findings of the medication_admin_continuous suite: one row per check with its count and pass/warn status.
SELECT 'medication_admin_continuous' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM medication_admin_continuous) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medication_admin_continuous)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id', 'string'), ('med_order_id', 'string'), ('admin_dttm', 'timestamp'), ('med_name', 'string'), ('med_category', 'string'), ('med_group', 'string'), ('med_route_name', 'string'), ('med_route_category', 'string'), ('med_dose', 'double'), ('med_dose_unit', 'string'), ('mar_action_name', 'string'), ('mar_action_category', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'medication_admin_continuous') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id'), ('med_order_id'), ('admin_dttm'), ('med_name'), ('med_category'), ('med_group'), ('med_route_name'), ('med_route_category'), ('med_dose'), ('med_dose_unit'), ('mar_action_name'), ('mar_action_category')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'medication_admin_continuous')) AS n
  UNION ALL
  SELECT 4 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'medication_admin_continuous' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_order_id' AS column_name, count(*) FILTER (WHERE med_order_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE med_order_id IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'admin_dttm' AS column_name, count(*) FILTER (WHERE admin_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE admin_dttm IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_name' AS column_name, count(*) FILTER (WHERE med_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE med_name IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_category' AS column_name, count(*) FILTER (WHERE med_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE med_category IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_group' AS column_name, count(*) FILTER (WHERE med_group IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE med_group IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_route_name' AS column_name, count(*) FILTER (WHERE med_route_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE med_route_name IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_route_category' AS column_name, count(*) FILTER (WHERE med_route_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE med_route_category IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_dose' AS column_name, count(*) FILTER (WHERE med_dose IS NULL OR isnan(med_dose)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE med_dose IS NULL OR isnan(med_dose)) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_dose_unit' AS column_name, count(*) FILTER (WHERE med_dose_unit IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE med_dose_unit IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'mar_action_name' AS column_name, count(*) FILTER (WHERE mar_action_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mar_action_name IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'mar_action_category' AS column_name, count(*) FILTER (WHERE mar_action_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mar_action_category IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous) WHERE missing_count > 0) AS n
) f
