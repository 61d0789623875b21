-- Findings of the encounter disposition checks: one row per check with its count and pass/warn status.
WITH declared AS (
  SELECT * FROM (VALUES ('encounter_id', 'VARCHAR'), ('age_at_admission', 'BIGINT'), ('disposition_name', 'VARCHAR'), ('disposition_category', 'VARCHAR')) d(column_name, expected)
), actual AS (
  SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'encounter_demographic_disposition'
), checks AS (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM encounter_demographic_disposition) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_demographic_disposition)) AS n
  UNION ALL SELECT 2, 'types', (SELECT count(*) FROM declared JOIN actual USING (column_name) WHERE data_type <> expected)
  UNION ALL SELECT 3, 'required_columns', (SELECT count(*) FROM declared WHERE column_name NOT IN (SELECT column_name FROM actual))
  UNION ALL SELECT 4, 'missingness', (SELECT (count(*) FILTER (WHERE encounter_id IS NULL) > 0)::INTEGER + (count(*) FILTER (WHERE age_at_admission IS NULL OR isnan(age_at_admission)) > 0)::INTEGER + (count(*) FILTER (WHERE disposition_name IS NULL) > 0)::INTEGER + (count(*) FILTER (WHERE disposition_category IS NULL) > 0)::INTEGER FROM encounter_demographic_disposition)
)
SELECT 'encounter_demographic_disposition' AS table_name, seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n FROM checks
