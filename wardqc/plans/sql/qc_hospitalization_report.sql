-- Findings of the hospitalization suite: one row per check with its count and pass/warn status.
SELECT 'hospitalization' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM hospitalization) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hospitalization)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('patient_id', 'string'), ('hospitalization_id', 'string'), ('hospitalization_joined_id', 'string'), ('admission_dttm', 'timestamp'), ('discharge_dttm', 'timestamp'), ('age_at_admission', 'bigint'), ('admission_type_name', 'string'), ('admission_type_category', 'string'), ('discharge_name', 'string'), ('discharge_category', 'string'), ('zipcode_nine_digit', 'string'), ('zipcode_five_digit', 'string'), ('census_block_code', 'string'), ('census_block_group_code', 'string'), ('census_tract', 'string'), ('state_code', 'string'), ('county_code', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'hospitalization') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('patient_id'), ('hospitalization_id'), ('hospitalization_joined_id'), ('admission_dttm'), ('discharge_dttm'), ('age_at_admission'), ('admission_type_name'), ('admission_type_category'), ('discharge_name'), ('discharge_category'), ('zipcode_nine_digit'), ('zipcode_five_digit'), ('census_block_code'), ('census_block_group_code'), ('census_tract'), ('state_code'), ('county_code')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'hospitalization')) AS n
  UNION ALL
  SELECT 4 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'hospitalization' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE patient_id IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'hospitalization_joined_id' AS column_name, count(*) FILTER (WHERE hospitalization_joined_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_joined_id IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'admission_dttm' AS column_name, count(*) FILTER (WHERE admission_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE admission_dttm IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'discharge_dttm' AS column_name, count(*) FILTER (WHERE discharge_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE discharge_dttm IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'age_at_admission' AS column_name, count(*) FILTER (WHERE age_at_admission IS NULL OR NOT regexp_full_match(regexp_replace(age_at_admission, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+([.][0-9]*)?')) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE age_at_admission IS NULL OR NOT regexp_full_match(regexp_replace(age_at_admission, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+([.][0-9]*)?')) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'admission_type_name' AS column_name, count(*) FILTER (WHERE admission_type_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE admission_type_name IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'admission_type_category' AS column_name, count(*) FILTER (WHERE admission_type_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE admission_type_category IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'discharge_name' AS column_name, count(*) FILTER (WHERE discharge_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE discharge_name IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'discharge_category' AS column_name, count(*) FILTER (WHERE discharge_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE discharge_category IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'zipcode_nine_digit' AS column_name, count(*) FILTER (WHERE zipcode_nine_digit IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE zipcode_nine_digit IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'zipcode_five_digit' AS column_name, count(*) FILTER (WHERE zipcode_five_digit IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE zipcode_five_digit IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'census_block_code' AS column_name, count(*) FILTER (WHERE census_block_code IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE census_block_code IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'census_block_group_code' AS column_name, count(*) FILTER (WHERE census_block_group_code IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE census_block_group_code IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'census_tract' AS column_name, count(*) FILTER (WHERE census_tract IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE census_tract IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE state_code IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE state_code IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'hospitalization' AS table_name, 'county_code' AS column_name, count(*) FILTER (WHERE county_code IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE county_code IS NULL) / count(*) END AS missing_pct FROM hospitalization) WHERE missing_count > 0) AS n
) f
