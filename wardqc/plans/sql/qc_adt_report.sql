-- Findings of the adt suite: one row per check with its count and pass/warn status.
SELECT 'adt' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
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
) f
