-- Declared columns against the tables' actual columns: actual type, expected type and status.
WITH d(table_name, position, column_name, expected) AS (VALUES
  ('adt', 1, 'hospitalization_id', 'string'),
  ('adt', 2, 'hospital_id', 'string'),
  ('adt', 3, 'in_dttm', 'timestamp'),
  ('adt', 4, 'out_dttm', 'timestamp'),
  ('adt', 5, 'location_name', 'string'),
  ('adt', 6, 'location_category', 'string'),
  ('hospitalization', 1, 'patient_id', 'string'),
  ('hospitalization', 2, 'hospitalization_id', 'string'),
  ('hospitalization', 3, 'hospitalization_joined_id', 'string'),
  ('hospitalization', 4, 'admission_dttm', 'timestamp'),
  ('hospitalization', 5, 'discharge_dttm', 'timestamp'),
  ('hospitalization', 6, 'age_at_admission', 'bigint'),
  ('hospitalization', 7, 'admission_type_name', 'string'),
  ('hospitalization', 8, 'admission_type_category', 'string'),
  ('hospitalization', 9, 'discharge_name', 'string'),
  ('hospitalization', 10, 'discharge_category', 'string'),
  ('hospitalization', 11, 'zipcode_nine_digit', 'string'),
  ('hospitalization', 12, 'zipcode_five_digit', 'string'),
  ('hospitalization', 13, 'census_block_code', 'string'),
  ('hospitalization', 14, 'census_block_group_code', 'string'),
  ('hospitalization', 15, 'census_tract', 'string'),
  ('hospitalization', 16, 'state_code', 'string'),
  ('hospitalization', 17, 'county_code', 'string'),
  ('labs', 1, 'hospitalization_id', 'string'),
  ('labs', 2, 'lab_order_dttm', 'timestamp'),
  ('labs', 3, 'lab_collect_dttm', 'timestamp'),
  ('labs', 4, 'lab_result_dttm', 'timestamp'),
  ('labs', 5, 'lab_order_name', 'string'),
  ('labs', 6, 'lab_order_category', 'string'),
  ('labs', 7, 'lab_name', 'string'),
  ('labs', 8, 'lab_category', 'string'),
  ('labs', 9, 'lab_value', 'string'),
  ('labs', 10, 'reference_unit', 'string'),
  ('labs', 11, 'lab_type_name', 'string'),
  ('labs', 12, 'lab_specimen_name', 'string'),
  ('labs', 13, 'lab_specimen_category', 'string'),
  ('labs', 14, 'lab_loinc_code', 'string'),
  ('medication_admin_continuous', 1, 'hospitalization_id', 'string'),
  ('medication_admin_continuous', 2, 'med_order_id', 'string'),
  ('medication_admin_continuous', 3, 'admin_dttm', 'timestamp'),
  ('medication_admin_continuous', 4, 'med_name', 'string'),
  ('medication_admin_continuous', 5, 'med_category', 'string'),
  ('medication_admin_continuous', 6, 'med_group', 'string'),
  ('medication_admin_continuous', 7, 'med_route_name', 'string'),
  ('medication_admin_continuous', 8, 'med_route_category', 'string'),
  ('medication_admin_continuous', 9, 'med_dose', 'double'),
  ('medication_admin_continuous', 10, 'med_dose_unit', 'string'),
  ('medication_admin_continuous', 11, 'mar_action_name', 'string'),
  ('medication_admin_continuous', 12, 'mar_action_category', 'string'),
  ('microbiology_culture', 1, 'hospitalization_id', 'string'),
  ('microbiology_culture', 2, 'organism_id', 'string'),
  ('microbiology_culture', 3, 'order_dttm', 'timestamp'),
  ('microbiology_culture', 4, 'collect_dttm', 'timestamp'),
  ('microbiology_culture', 5, 'result_dttm', 'timestamp'),
  ('microbiology_culture', 6, 'fluid_name', 'string'),
  ('microbiology_culture', 7, 'fluid_category', 'string'),
  ('microbiology_culture', 8, 'component_name', 'string'),
  ('microbiology_culture', 9, 'component_category', 'string'),
  ('microbiology_culture', 10, 'organism_name', 'string'),
  ('microbiology_culture', 11, 'organism_category', 'string'),
  ('patient', 1, 'patient_id', 'string'),
  ('patient', 2, 'race_name', 'string'),
  ('patient', 3, 'race_category', 'string'),
  ('patient', 4, 'ethnicity_name', 'string'),
  ('patient', 5, 'ethnicity_category', 'string'),
  ('patient', 6, 'sex_name', 'string'),
  ('patient', 7, 'sex_category', 'string'),
  ('patient', 8, 'birth_date', 'timestamp'),
  ('patient', 9, 'death_dttm', 'timestamp'),
  ('patient', 10, 'language_name', 'string'),
  ('patient', 11, 'language_category', 'string'),
  ('patient_assessments', 1, 'hospitalization_id', 'string'),
  ('patient_assessments', 2, 'recorded_dttm', 'timestamp'),
  ('patient_assessments', 3, 'assessment_name', 'string'),
  ('patient_assessments', 4, 'assessment_category', 'string'),
  ('patient_assessments', 5, 'assessment_group', 'string'),
  ('patient_assessments', 6, 'numerical_value', 'double'),
  ('patient_assessments', 7, 'categorical_value', 'string'),
  ('patient_assessments', 8, 'text_value', 'string'),
  ('patient_position', 1, 'patient_id', 'string'),
  ('patient_position', 2, 'hospitalization_id', 'string'),
  ('patient_position', 3, 'recorded_dttm', 'timestamp'),
  ('patient_position', 4, 'position_name', 'string'),
  ('patient_position', 5, 'position_category', 'string'),
  ('respiratory_support', 1, 'hospitalization_id', 'string'),
  ('respiratory_support', 2, 'recorded_dttm', 'timestamp'),
  ('respiratory_support', 3, 'device_name', 'string'),
  ('respiratory_support', 4, 'device_category', 'string'),
  ('respiratory_support', 5, 'vent_brand_name', 'string'),
  ('respiratory_support', 6, 'mode_name', 'string'),
  ('respiratory_support', 7, 'mode_category', 'string'),
  ('respiratory_support', 8, 'tracheostomy', 'boolean'),
  ('respiratory_support', 9, 'lpm_set', 'double'),
  ('respiratory_support', 10, 'fio2_set', 'double'),
  ('respiratory_support', 11, 'tidal_volume_set', 'double'),
  ('respiratory_support', 12, 'resp_rate_set', 'double'),
  ('respiratory_support', 13, 'pressure_control_set', 'double'),
  ('respiratory_support', 14, 'pressure_support_set', 'double'),
  ('respiratory_support', 15, 'flow_rate_set', 'double'),
  ('respiratory_support', 16, 'peak_inspiratory_pressure_set', 'double'),
  ('respiratory_support', 17, 'inspiratory_time_set', 'double'),
  ('respiratory_support', 18, 'peep_set', 'double'),
  ('respiratory_support', 19, 'tidal_volume_obs', 'double'),
  ('respiratory_support', 20, 'resp_rate_obs', 'double'),
  ('respiratory_support', 21, 'plateau_pressure_obs', 'double'),
  ('respiratory_support', 22, 'peak_inspiratory_pressure_obs', 'double'),
  ('respiratory_support', 23, 'peep_obs', 'double'),
  ('respiratory_support', 24, 'minute_vent_obs', 'double'),
  ('respiratory_support', 25, 'mean_airway_pressure_obs', 'double'),
  ('vitals', 1, 'hospitalization_id', 'string'),
  ('vitals', 2, 'recorded_dttm', 'timestamp'),
  ('vitals', 3, 'vital_name', 'string'),
  ('vitals', 4, 'vital_category', 'string'),
  ('vitals', 5, 'vital_value', 'double'),
  ('vitals', 6, 'meas_site_name', 'string')
), a AS (
  SELECT c.table_name, c.column_name, CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
                     WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                     WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                     ELSE lower(c.data_type) END AS actual
  FROM information_schema.columns c
)
SELECT d.table_name, d.position, d.column_name, coalesce(a.actual, 'Not Found') AS actual, d.expected,
       CASE WHEN a.actual IS NULL THEN 'Missing' WHEN a.actual = d.expected THEN 'Match' ELSE 'Mismatch' END AS status
FROM d LEFT JOIN a ON a.table_name = d.table_name AND a.column_name = d.column_name
