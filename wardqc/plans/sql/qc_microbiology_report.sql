-- Findings of the microbiology_culture suite: one row per check with its count and pass/warn status.
SELECT 'microbiology_culture' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f
