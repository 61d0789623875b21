-- Per foreign key: rows, rows with a key, rows whose key has no parent row.
SELECT 'adt' AS table_name, 'hospitalization_id' AS key_column, 'hospitalization' AS parent_table, count(*) AS rows,
       count(hospitalization_id) AS keyed_rows,
       count(*) FILTER (WHERE hospitalization_id IS NOT NULL AND hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization WHERE hospitalization_id IS NOT NULL)) AS orphan_rows
FROM adt
UNION ALL
SELECT 'hospitalization' AS table_name, 'patient_id' AS key_column, 'patient' AS parent_table, count(*) AS rows,
       count(patient_id) AS keyed_rows,
       count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)) AS orphan_rows
FROM hospitalization
UNION ALL
SELECT 'labs' AS table_name, 'hospitalization_id' AS key_column, 'hospitalization' AS parent_table, count(*) AS rows,
       count(hospitalization_id) AS keyed_rows,
       count(*) FILTER (WHERE hospitalization_id IS NOT NULL AND hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization WHERE hospitalization_id IS NOT NULL)) AS orphan_rows
FROM labs
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'hospitalization_id' AS key_column, 'hospitalization' AS parent_table, count(*) AS rows,
       count(hospitalization_id) AS keyed_rows,
       count(*) FILTER (WHERE hospitalization_id IS NOT NULL AND hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization WHERE hospitalization_id IS NOT NULL)) AS orphan_rows
FROM medication_admin_continuous
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'hospitalization_id' AS key_column, 'hospitalization' AS parent_table, count(*) AS rows,
       count(hospitalization_id) AS keyed_rows,
       count(*) FILTER (WHERE hospitalization_id IS NOT NULL AND hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization WHERE hospitalization_id IS NOT NULL)) AS orphan_rows
FROM microbiology_culture
UNION ALL
SELECT 'patient_assessments' AS table_name, 'hospitalization_id' AS key_column, 'hospitalization' AS parent_table, count(*) AS rows,
       count(hospitalization_id) AS keyed_rows,
       count(*) FILTER (WHERE hospitalization_id IS NOT NULL AND hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization WHERE hospitalization_id IS NOT NULL)) AS orphan_rows
FROM patient_assessments
UNION ALL
SELECT 'patient_position' AS table_name, 'hospitalization_id' AS key_column, 'hospitalization' AS parent_table, count(*) AS rows,
       count(hospitalization_id) AS keyed_rows,
       count(*) FILTER (WHERE hospitalization_id IS NOT NULL AND hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization WHERE hospitalization_id IS NOT NULL)) AS orphan_rows
FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'patient_id' AS key_column, 'patient' AS parent_table, count(*) AS rows,
       count(patient_id) AS keyed_rows,
       count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)) AS orphan_rows
FROM patient_position
UNION ALL
SELECT 'respiratory_support' AS table_name, 'hospitalization_id' AS key_column, 'hospitalization' AS parent_table, count(*) AS rows,
       count(hospitalization_id) AS keyed_rows,
       count(*) FILTER (WHERE hospitalization_id IS NOT NULL AND hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization WHERE hospitalization_id IS NOT NULL)) AS orphan_rows
FROM respiratory_support
UNION ALL
SELECT 'vitals' AS table_name, 'hospitalization_id' AS key_column, 'hospitalization' AS parent_table, count(*) AS rows,
       count(hospitalization_id) AS keyed_rows,
       count(*) FILTER (WHERE hospitalization_id IS NOT NULL AND hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization WHERE hospitalization_id IS NOT NULL)) AS orphan_rows
FROM vitals
