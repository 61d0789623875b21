-- Events charted before their stay's admission or after its latest discharge; stays discharged before admission.
WITH w AS (
  SELECT hospitalization_id, min(admission_dttm) AS s, max(discharge_dttm) AS e,
         count(*) FILTER (WHERE discharge_dttm IS NULL) AS open_rows
  FROM hospitalization WHERE hospitalization_id IS NOT NULL GROUP BY hospitalization_id
)
SELECT 'adt' AS table_name, 'in_dttm' AS time_column, count(*) AS rows,
       count(w.hospitalization_id) AS matched_rows,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND e.in_dttm < w.s) AS before_admission,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND w.open_rows = 0 AND e.in_dttm > w.e) AS after_discharge
FROM adt e LEFT JOIN w ON e.hospitalization_id = w.hospitalization_id
UNION ALL
SELECT 'labs' AS table_name, 'lab_collect_dttm' AS time_column, count(*) AS rows,
       count(w.hospitalization_id) AS matched_rows,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND e.lab_collect_dttm < w.s) AS before_admission,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND w.open_rows = 0 AND e.lab_collect_dttm > w.e) AS after_discharge
FROM labs e LEFT JOIN w ON e.hospitalization_id = w.hospitalization_id
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'admin_dttm' AS time_column, count(*) AS rows,
       count(w.hospitalization_id) AS matched_rows,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND e.admin_dttm < w.s) AS before_admission,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND w.open_rows = 0 AND e.admin_dttm > w.e) AS after_discharge
FROM medication_admin_continuous e LEFT JOIN w ON e.hospitalization_id = w.hospitalization_id
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'collect_dttm' AS time_column, count(*) AS rows,
       count(w.hospitalization_id) AS matched_rows,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND e.collect_dttm < w.s) AS before_admission,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND w.open_rows = 0 AND e.collect_dttm > w.e) AS after_discharge
FROM microbiology_culture e LEFT JOIN w ON e.hospitalization_id = w.hospitalization_id
UNION ALL
SELECT 'patient_assessments' AS table_name, 'recorded_dttm' AS time_column, count(*) AS rows,
       count(w.hospitalization_id) AS matched_rows,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND e.recorded_dttm < w.s) AS before_admission,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND w.open_rows = 0 AND e.recorded_dttm > w.e) AS after_discharge
FROM patient_assessments e LEFT JOIN w ON e.hospitalization_id = w.hospitalization_id
UNION ALL
SELECT 'patient_position' AS table_name, 'recorded_dttm' AS time_column, count(*) AS rows,
       count(w.hospitalization_id) AS matched_rows,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND e.recorded_dttm < w.s) AS before_admission,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND w.open_rows = 0 AND e.recorded_dttm > w.e) AS after_discharge
FROM patient_position e LEFT JOIN w ON e.hospitalization_id = w.hospitalization_id
UNION ALL
SELECT 'respiratory_support' AS table_name, 'recorded_dttm' AS time_column, count(*) AS rows,
       count(w.hospitalization_id) AS matched_rows,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND e.recorded_dttm < w.s) AS before_admission,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND w.open_rows = 0 AND e.recorded_dttm > w.e) AS after_discharge
FROM respiratory_support e LEFT JOIN w ON e.hospitalization_id = w.hospitalization_id
UNION ALL
SELECT 'vitals' AS table_name, 'recorded_dttm' AS time_column, count(*) AS rows,
       count(w.hospitalization_id) AS matched_rows,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND e.recorded_dttm < w.s) AS before_admission,
       count(*) FILTER (WHERE w.hospitalization_id IS NOT NULL AND w.open_rows = 0 AND e.recorded_dttm > w.e) AS after_discharge
FROM vitals e LEFT JOIN w ON e.hospitalization_id = w.hospitalization_id
UNION ALL
SELECT 'hospitalization' AS table_name, 'discharge_dttm' AS time_column, count(*) AS rows, count(*) AS matched_rows,
       count(*) FILTER (WHERE discharge_dttm < admission_dttm) AS before_admission, 0::BIGINT AS after_discharge
FROM hospitalization
