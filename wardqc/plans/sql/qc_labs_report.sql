-- Findings of the labs suite: one row per check with its count and pass/warn status.
SELECT 'labs' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f
