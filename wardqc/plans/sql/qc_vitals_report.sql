-- Findings of the vitals suite: one row per check with its count and pass/warn status.
SELECT 'vitals' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f
