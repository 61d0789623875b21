-- Findings of every table's suite over the whole data set.
(SELECT 'adt' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM adt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adt)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id', 'string'), ('hospital_id', 'string'), ('in_dttm', 'timestamp'), ('out_dttm', 'timestamp'), ('location_name', 'string'), ('location_category', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'adt') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('patient_id'), ('hospitalization_id'), ('hospital_id'), ('in_dttm'), ('out_dttm'), ('location_name'), ('location_category')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'adt')) AS n
  UNION ALL
  SELECT 4 AS seq, 'categories' AS check_name, (SELECT count(*) FROM (SELECT e.location_category, count(a.location_category) > 0 AS present, count(a.location_category) AS rows
FROM (VALUES ('ER'), ('OR'), ('ICU'), ('Ward'), ('Other')) e(location_category)
LEFT JOIN adt a ON a.location_category = e.location_category
GROUP BY e.location_category) WHERE NOT present) AS n
  UNION ALL
  SELECT 5 AS seq, 'overlaps' AS check_name, (SELECT count(*) FROM (WITH p AS (
  SELECT DISTINCT hospitalization_id, patient_id FROM hospitalization
  WHERE hospitalization_id IS NOT NULL AND patient_id IS NOT NULL
), a AS (
  SELECT p.patient_id, adt.location_name, adt.location_category, adt.in_dttm, adt.out_dttm
  FROM adt JOIN p ON adt.hospitalization_id = p.hospitalization_id
), w AS (
  SELECT *,
         lead(location_name) OVER o AS next_location_name,
         lead(location_category) OVER o AS next_location_category,
         lead(in_dttm) OVER o AS next_in_dttm,
         lead(1) OVER o AS has_next
  FROM a
  WINDOW o AS (PARTITION BY patient_id ORDER BY in_dttm ASC NULLS LAST, out_dttm ASC NULLS LAST,
               location_name ASC NULLS LAST, location_category ASC NULLS LAST)
)
SELECT patient_id, location_name, location_category, next_location_name, next_location_category,
       in_dttm, out_dttm, next_in_dttm
FROM w
WHERE has_next IS NOT NULL AND out_dttm > next_in_dttm
  AND location_name IS DISTINCT FROM next_location_name)) AS n
  UNION ALL
  SELECT 6 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'adt' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'hospital_id' AS column_name, count(*) FILTER (WHERE hospital_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospital_id IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'in_dttm' AS column_name, count(*) FILTER (WHERE in_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE in_dttm IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'out_dttm' AS column_name, count(*) FILTER (WHERE out_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE out_dttm IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'location_name' AS column_name, count(*) FILTER (WHERE location_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE location_name IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'location_category' AS column_name, count(*) FILTER (WHERE location_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE location_category IS NULL) / count(*) END AS missing_pct FROM adt) WHERE missing_count > 0) AS n
) f)
UNION ALL
(SELECT 'hospitalization' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f)
UNION ALL
(SELECT 'labs' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM labs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labs)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id', 'string'), ('lab_order_dttm', 'timestamp'), ('lab_collect_dttm', 'timestamp'), ('lab_result_dttm', 'timestamp'), ('lab_order_name', 'string'), ('lab_order_category', 'string'), ('lab_name', 'string'), ('lab_category', 'string'), ('lab_value', 'string'), ('reference_unit', 'string'), ('lab_type_name', 'string'), ('lab_specimen_name', 'string'), ('lab_specimen_category', 'string'), ('lab_loinc_code', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'labs') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id'), ('lab_order_dttm'), ('lab_collect_dttm'), ('lab_result_dttm'), ('lab_order_name'), ('lab_order_category'), ('lab_name'), ('lab_category'), ('lab_value'), ('reference_unit'), ('lab_specimen_name'), ('lab_specimen_category'), ('lab_type_name'), ('lab_loinc_code')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'labs')) AS n
  UNION ALL
  SELECT 4 AS seq, 'non_numeric' AS check_name, (SELECT bad_values FROM (WITH c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE lab_value IS NULL OR NOT regexp_full_match(
           regexp_replace(lab_value, '^\s+|\s+$', '', 'g'),
           '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS bad_values
  FROM labs
)
SELECT rows, bad_values, bad_values > 0 AS any_non_numeric, false AS has_numeric_column FROM c)) AS n
  UNION ALL
  SELECT 5 AS seq, 'categories' AS check_name, (SELECT count(*) FROM (SELECT DISTINCT category FROM outlier_thresholds WHERE rule_set = 'labs') e WHERE e.category NOT IN (SELECT lower(lab_category) FROM labs WHERE lab_category IS NOT NULL)) AS n
  UNION ALL
  SELECT 6 AS seq, 'outliers' AS check_name, (SELECT outlier_count FROM (WITH flag AS (
  SELECT count(*) FILTER (WHERE lab_value IS NOT NULL AND NOT regexp_full_match(
           regexp_replace(lab_value, '^\s+|\s+$', '', 'g'),
           '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS all_plain
  FROM labs
), l AS (
  SELECT labs.*,
         CASE WHEN (SELECT all_plain FROM flag)
              THEN TRY_CAST(regexp_replace(lab_value, '^\s+|\s+$', '', 'g') AS DOUBLE)
              ELSE TRY_CAST(NULLIF(regexp_extract(lab_value, '([0-9]+[.]?[0-9]*)', 1), '') AS DOUBLE)
         END AS lab_value_numeric
  FROM labs
), r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'labs' GROUP BY category
), t AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE (l.lab_value_numeric < r.lo OR l.lab_value_numeric > r.hi)) AS outlier_count
  FROM l LEFT JOIN r ON l.lab_category = r.category
)
SELECT total_rows, outlier_count,
       CASE WHEN total_rows = 0 THEN NULL ELSE outlier_count::DOUBLE / total_rows END AS outlier_ratio
FROM t)) AS n
  UNION ALL
  SELECT 7 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'labs' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_order_dttm' AS column_name, count(*) FILTER (WHERE lab_order_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_order_dttm IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_collect_dttm' AS column_name, count(*) FILTER (WHERE lab_collect_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_collect_dttm IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_result_dttm' AS column_name, count(*) FILTER (WHERE lab_result_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_result_dttm IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_order_name' AS column_name, count(*) FILTER (WHERE lab_order_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_order_name IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_order_category' AS column_name, count(*) FILTER (WHERE lab_order_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_order_category IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_name' AS column_name, count(*) FILTER (WHERE lab_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_name IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_category' AS column_name, count(*) FILTER (WHERE lab_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_category IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_value' AS column_name, count(*) FILTER (WHERE lab_value IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_value IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'reference_unit' AS column_name, count(*) FILTER (WHERE reference_unit IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE reference_unit IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_type_name' AS column_name, count(*) FILTER (WHERE lab_type_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_type_name IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_specimen_name' AS column_name, count(*) FILTER (WHERE lab_specimen_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_specimen_name IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_specimen_category' AS column_name, count(*) FILTER (WHERE lab_specimen_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_specimen_category IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_loinc_code' AS column_name, count(*) FILTER (WHERE lab_loinc_code IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_loinc_code IS NULL) / count(*) END AS missing_pct FROM labs) WHERE missing_count > 0) AS n
) f)
UNION ALL
(SELECT 'medication_admin_continuous' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f)
UNION ALL
(SELECT 'microbiology_culture' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM microbiology_culture) - (SELECT count(*) FROM (SELECT DISTINCT * FROM microbiology_culture)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id', 'string'), ('organism_id', 'string'), ('order_dttm', 'timestamp'), ('collect_dttm', 'timestamp'), ('result_dttm', 'timestamp'), ('fluid_name', 'string'), ('fluid_category', 'string'), ('component_name', 'string'), ('component_category', 'string'), ('organism_name', 'string'), ('organism_category', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'microbiology_culture') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id'), ('organism_id'), ('order_dttm'), ('collect_dttm'), ('result_dttm'), ('fluid_name'), ('fluid_category'), ('component_name'), ('component_category'), ('organism_name'), ('organism_category')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'microbiology_culture')) AS n
  UNION ALL
  SELECT 4 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'microbiology_culture' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'organism_id' AS column_name, count(*) FILTER (WHERE organism_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE organism_id IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'order_dttm' AS column_name, count(*) FILTER (WHERE order_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE order_dttm IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'collect_dttm' AS column_name, count(*) FILTER (WHERE collect_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE collect_dttm IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'result_dttm' AS column_name, count(*) FILTER (WHERE result_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE result_dttm IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'fluid_name' AS column_name, count(*) FILTER (WHERE fluid_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE fluid_name IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'fluid_category' AS column_name, count(*) FILTER (WHERE fluid_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE fluid_category IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'component_name' AS column_name, count(*) FILTER (WHERE component_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE component_name IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'component_category' AS column_name, count(*) FILTER (WHERE component_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE component_category IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'organism_name' AS column_name, count(*) FILTER (WHERE organism_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE organism_name IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'organism_category' AS column_name, count(*) FILTER (WHERE organism_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE organism_category IS NULL) / count(*) END AS missing_pct FROM microbiology_culture) WHERE missing_count > 0) AS n
) f)
UNION ALL
(SELECT 'patient' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f)
UNION ALL
(SELECT 'patient_assessments' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f)
UNION ALL
(SELECT 'patient_position' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f)
UNION ALL
(SELECT 'respiratory_support' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM respiratory_support) - (SELECT count(*) FROM (SELECT DISTINCT * FROM respiratory_support)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id', 'string'), ('recorded_dttm', 'timestamp'), ('device_name', 'string'), ('device_category', 'string'), ('vent_brand_name', 'string'), ('mode_name', 'string'), ('mode_category', 'string'), ('tracheostomy', 'boolean'), ('lpm_set', 'double'), ('fio2_set', 'double'), ('tidal_volume_set', 'double'), ('resp_rate_set', 'double'), ('pressure_control_set', 'double'), ('pressure_support_set', 'double'), ('flow_rate_set', 'double'), ('peak_inspiratory_pressure_set', 'double'), ('inspiratory_time_set', 'double'), ('peep_set', 'double'), ('tidal_volume_obs', 'double'), ('resp_rate_obs', 'double'), ('plateau_pressure_obs', 'double'), ('peak_inspiratory_pressure_obs', 'double'), ('peep_obs', 'double'), ('minute_vent_obs', 'double'), ('mean_airway_pressure_obs', 'double')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'respiratory_support') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id'), ('recorded_dttm'), ('device_name'), ('device_category'), ('vent_brand_name'), ('mode_name'), ('mode_category'), ('tracheostomy'), ('lpm_set'), ('fio2_set'), ('tidal_volume_set'), ('resp_rate_set'), ('pressure_control_set'), ('pressure_support_set'), ('flow_rate_set'), ('peak_inspiratory_pressure_set'), ('inspiratory_time_set'), ('peep_set'), ('tidal_volume_obs'), ('resp_rate_obs'), ('plateau_pressure_obs'), ('peak_inspiratory_pressure_obs'), ('peep_obs'), ('minute_vent_obs'), ('mean_airway_pressure_obs')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'respiratory_support')) AS n
  UNION ALL
  SELECT 4 AS seq, 'outliers' AS check_name, (SELECT outlier_cells FROM (WITH c AS (
SELECT hospitalization_id,
       recorded_dttm,
       device_name,
       device_category,
       vent_brand_name,
       mode_name,
       mode_category,
       CASE WHEN lower(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g')) = 'true' THEN true WHEN lower(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g')) = 'false' THEN false WHEN regexp_full_match(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND NOT isnan(TRY_CAST(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g') AS DOUBLE) <> 0 END AS tracheostomy,
       CASE WHEN isnan(lpm_set) THEN NULL ELSE lpm_set END AS lpm_set,
       CASE WHEN isnan(fio2_set) THEN NULL ELSE fio2_set END AS fio2_set,
       CASE WHEN isnan(tidal_volume_set) THEN NULL ELSE tidal_volume_set END AS tidal_volume_set,
       CASE WHEN isnan(resp_rate_set) THEN NULL ELSE resp_rate_set END AS resp_rate_set,
       CASE WHEN isnan(pressure_control_set) THEN NULL ELSE pressure_control_set END AS pressure_control_set,
       CASE WHEN isnan(pressure_support_set) THEN NULL ELSE pressure_support_set END AS pressure_support_set,
       CASE WHEN isnan(flow_rate_set) THEN NULL ELSE flow_rate_set END AS flow_rate_set,
       CASE WHEN isnan(peak_inspiratory_pressure_set) THEN NULL ELSE peak_inspiratory_pressure_set END AS peak_inspiratory_pressure_set,
       CASE WHEN isnan(inspiratory_time_set) THEN NULL ELSE inspiratory_time_set END AS inspiratory_time_set,
       CASE WHEN isnan(peep_set) THEN NULL ELSE peep_set END AS peep_set,
       CASE WHEN isnan(tidal_volume_obs) THEN NULL ELSE tidal_volume_obs END AS tidal_volume_obs,
       CASE WHEN isnan(resp_rate_obs) THEN NULL ELSE resp_rate_obs END AS resp_rate_obs,
       CASE WHEN isnan(plateau_pressure_obs) THEN NULL ELSE plateau_pressure_obs END AS plateau_pressure_obs,
       CASE WHEN isnan(peak_inspiratory_pressure_obs) THEN NULL ELSE peak_inspiratory_pressure_obs END AS peak_inspiratory_pressure_obs,
       CASE WHEN isnan(peep_obs) THEN NULL ELSE peep_obs END AS peep_obs,
       CASE WHEN isnan(minute_vent_obs) THEN NULL ELSE minute_vent_obs END AS minute_vent_obs,
       CASE WHEN isnan(mean_airway_pressure_obs) THEN NULL ELSE mean_airway_pressure_obs END AS mean_airway_pressure_obs
FROM respiratory_support
), r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'respiratory_support' GROUP BY category
), t AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE (lpm_set < (SELECT lo FROM r WHERE category = 'lpm_set') OR lpm_set > (SELECT hi FROM r WHERE category = 'lpm_set'))) + count(*) FILTER (WHERE (fio2_set < (SELECT lo FROM r WHERE category = 'fio2_set') OR fio2_set > (SELECT hi FROM r WHERE category = 'fio2_set'))) + count(*) FILTER (WHERE (tidal_volume_set < (SELECT lo FROM r WHERE category = 'tidal_volume_set') OR tidal_volume_set > (SELECT hi FROM r WHERE category = 'tidal_volume_set'))) + count(*) FILTER (WHERE (resp_rate_set < (SELECT lo FROM r WHERE category = 'resp_rate_set') OR resp_rate_set > (SELECT hi FROM r WHERE category = 'resp_rate_set'))) + count(*) FILTER (WHERE (pressure_control_set < (SELECT lo FROM r WHERE category = 'pressure_control_set') OR pressure_control_set > (SELECT hi FROM r WHERE category = 'pressure_control_set'))) + count(*) FILTER (WHERE (pressure_support_set < (SELECT lo FROM r WHERE category = 'pressure_support_set') OR pressure_support_set > (SELECT hi FROM r WHERE category = 'pressure_support_set'))) + count(*) FILTER (WHERE (flow_rate_set < (SELECT lo FROM r WHERE category = 'flow_rate_set') OR flow_rate_set > (SELECT hi FROM r WHERE category = 'flow_rate_set'))) + count(*) FILTER (WHERE (peak_inspiratory_pressure_set < (SELECT lo FROM r WHERE category = 'peak_inspiratory_pressure_set') OR peak_inspiratory_pressure_set > (SELECT hi FROM r WHERE category = 'peak_inspiratory_pressure_set'))) + count(*) FILTER (WHERE (inspiratory_time_set < (SELECT lo FROM r WHERE category = 'inspiratory_time_set') OR inspiratory_time_set > (SELECT hi FROM r WHERE category = 'inspiratory_time_set'))) + count(*) FILTER (WHERE (peep_set < (SELECT lo FROM r WHERE category = 'peep_set') OR peep_set > (SELECT hi FROM r WHERE category = 'peep_set'))) + count(*) FILTER (WHERE (tidal_volume_obs < (SELECT lo FROM r WHERE category = 'tidal_volume_obs') OR tidal_volume_obs > (SELECT hi FROM r WHERE category = 'tidal_volume_obs'))) + count(*) FILTER (WHERE (resp_rate_obs < (SELECT lo FROM r WHERE category = 'resp_rate_obs') OR resp_rate_obs > (SELECT hi FROM r WHERE category = 'resp_rate_obs'))) + count(*) FILTER (WHERE (plateau_pressure_obs < (SELECT lo FROM r WHERE category = 'plateau_pressure_obs') OR plateau_pressure_obs > (SELECT hi FROM r WHERE category = 'plateau_pressure_obs'))) + count(*) FILTER (WHERE (peak_inspiratory_pressure_obs < (SELECT lo FROM r WHERE category = 'peak_inspiratory_pressure_obs') OR peak_inspiratory_pressure_obs > (SELECT hi FROM r WHERE category = 'peak_inspiratory_pressure_obs'))) + count(*) FILTER (WHERE (peep_obs < (SELECT lo FROM r WHERE category = 'peep_obs') OR peep_obs > (SELECT hi FROM r WHERE category = 'peep_obs'))) + count(*) FILTER (WHERE (minute_vent_obs < (SELECT lo FROM r WHERE category = 'minute_vent_obs') OR minute_vent_obs > (SELECT hi FROM r WHERE category = 'minute_vent_obs'))) + count(*) FILTER (WHERE (mean_airway_pressure_obs < (SELECT lo FROM r WHERE category = 'mean_airway_pressure_obs') OR mean_airway_pressure_obs > (SELECT hi FROM r WHERE category = 'mean_airway_pressure_obs'))) AS outlier_cells FROM c
)
SELECT total_rows, outlier_cells, CASE WHEN total_rows = 0 THEN NULL ELSE outlier_cells::DOUBLE / total_rows END AS outlier_ratio FROM t)) AS n
  UNION ALL
  SELECT 5 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'respiratory_support' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'recorded_dttm' AS column_name, count(*) FILTER (WHERE recorded_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE recorded_dttm IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'device_name' AS column_name, count(*) FILTER (WHERE device_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE device_name IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'device_category' AS column_name, count(*) FILTER (WHERE device_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE device_category IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'vent_brand_name' AS column_name, count(*) FILTER (WHERE vent_brand_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE vent_brand_name IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'mode_name' AS column_name, count(*) FILTER (WHERE mode_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mode_name IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'mode_category' AS column_name, count(*) FILTER (WHERE mode_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mode_category IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'tracheostomy' AS column_name, count(*) FILTER (WHERE tracheostomy IS NULL OR NOT (lower(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g')) IN ('true', 'false') OR (regexp_full_match(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND NOT isnan(TRY_CAST(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g') AS DOUBLE))))) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE tracheostomy IS NULL OR NOT (lower(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g')) IN ('true', 'false') OR (regexp_full_match(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND NOT isnan(TRY_CAST(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g') AS DOUBLE))))) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'lpm_set' AS column_name, count(*) FILTER (WHERE lpm_set IS NULL OR isnan(lpm_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lpm_set IS NULL OR isnan(lpm_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'fio2_set' AS column_name, count(*) FILTER (WHERE fio2_set IS NULL OR isnan(fio2_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE fio2_set IS NULL OR isnan(fio2_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'tidal_volume_set' AS column_name, count(*) FILTER (WHERE tidal_volume_set IS NULL OR isnan(tidal_volume_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE tidal_volume_set IS NULL OR isnan(tidal_volume_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'resp_rate_set' AS column_name, count(*) FILTER (WHERE resp_rate_set IS NULL OR isnan(resp_rate_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE resp_rate_set IS NULL OR isnan(resp_rate_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'pressure_control_set' AS column_name, count(*) FILTER (WHERE pressure_control_set IS NULL OR isnan(pressure_control_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE pressure_control_set IS NULL OR isnan(pressure_control_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'pressure_support_set' AS column_name, count(*) FILTER (WHERE pressure_support_set IS NULL OR isnan(pressure_support_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE pressure_support_set IS NULL OR isnan(pressure_support_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'flow_rate_set' AS column_name, count(*) FILTER (WHERE flow_rate_set IS NULL OR isnan(flow_rate_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE flow_rate_set IS NULL OR isnan(flow_rate_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'peak_inspiratory_pressure_set' AS column_name, count(*) FILTER (WHERE peak_inspiratory_pressure_set IS NULL OR isnan(peak_inspiratory_pressure_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE peak_inspiratory_pressure_set IS NULL OR isnan(peak_inspiratory_pressure_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'inspiratory_time_set' AS column_name, count(*) FILTER (WHERE inspiratory_time_set IS NULL OR isnan(inspiratory_time_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE inspiratory_time_set IS NULL OR isnan(inspiratory_time_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'peep_set' AS column_name, count(*) FILTER (WHERE peep_set IS NULL OR isnan(peep_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE peep_set IS NULL OR isnan(peep_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'tidal_volume_obs' AS column_name, count(*) FILTER (WHERE tidal_volume_obs IS NULL OR isnan(tidal_volume_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE tidal_volume_obs IS NULL OR isnan(tidal_volume_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'resp_rate_obs' AS column_name, count(*) FILTER (WHERE resp_rate_obs IS NULL OR isnan(resp_rate_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE resp_rate_obs IS NULL OR isnan(resp_rate_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'plateau_pressure_obs' AS column_name, count(*) FILTER (WHERE plateau_pressure_obs IS NULL OR isnan(plateau_pressure_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE plateau_pressure_obs IS NULL OR isnan(plateau_pressure_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'peak_inspiratory_pressure_obs' AS column_name, count(*) FILTER (WHERE peak_inspiratory_pressure_obs IS NULL OR isnan(peak_inspiratory_pressure_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE peak_inspiratory_pressure_obs IS NULL OR isnan(peak_inspiratory_pressure_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'peep_obs' AS column_name, count(*) FILTER (WHERE peep_obs IS NULL OR isnan(peep_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE peep_obs IS NULL OR isnan(peep_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'minute_vent_obs' AS column_name, count(*) FILTER (WHERE minute_vent_obs IS NULL OR isnan(minute_vent_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE minute_vent_obs IS NULL OR isnan(minute_vent_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'mean_airway_pressure_obs' AS column_name, count(*) FILTER (WHERE mean_airway_pressure_obs IS NULL OR isnan(mean_airway_pressure_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mean_airway_pressure_obs IS NULL OR isnan(mean_airway_pressure_obs)) / count(*) END AS missing_pct FROM respiratory_support) WHERE missing_count > 0) AS n
) f)
UNION ALL
(SELECT 'vitals' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM vitals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vitals)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id', 'string'), ('recorded_dttm', 'timestamp'), ('vital_name', 'string'), ('vital_category', 'string'), ('vital_value', 'double'), ('meas_site_name', 'string')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'vitals') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id'), ('recorded_dttm'), ('vital_name'), ('vital_category'), ('vital_value'), ('meas_site_name')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'vitals')) AS n
  UNION ALL
  SELECT 4 AS seq, 'categories' AS check_name, (SELECT count(*) FROM (SELECT DISTINCT category FROM outlier_thresholds WHERE rule_set = 'vitals') e WHERE e.category NOT IN (SELECT lower(vital_category) FROM vitals WHERE vital_category IS NOT NULL)) AS n
  UNION ALL
  SELECT 5 AS seq, 'outliers' AS check_name, (SELECT outlier_count FROM (WITH r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'vitals' GROUP BY category
), t AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE NOT isnan(v.vital_value) AND (v.vital_value < r.lo OR v.vital_value > r.hi)) AS outlier_count
  FROM vitals v LEFT JOIN r ON v.vital_category = r.category
)
SELECT total_rows, outlier_count,
       CASE WHEN total_rows = 0 THEN NULL ELSE outlier_count::DOUBLE / total_rows END AS outlier_ratio
FROM t)) AS n
  UNION ALL
  SELECT 6 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'vitals' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'recorded_dttm' AS column_name, count(*) FILTER (WHERE recorded_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE recorded_dttm IS NULL) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'vital_name' AS column_name, count(*) FILTER (WHERE vital_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE vital_name IS NULL) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'vital_category' AS column_name, count(*) FILTER (WHERE vital_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE vital_category IS NULL) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'vital_value' AS column_name, count(*) FILTER (WHERE vital_value IS NULL OR isnan(vital_value)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE vital_value IS NULL OR isnan(vital_value)) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'meas_site_name' AS column_name, count(*) FILTER (WHERE meas_site_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE meas_site_name IS NULL) / count(*) END AS missing_pct FROM vitals) WHERE missing_count > 0) AS n
) f)
