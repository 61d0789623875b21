-- Required columns in the project's order and whether each exists.
WITH d(table_name, position, column_name) AS (VALUES
  ('adt', 1, 'patient_id'),
  ('adt', 2, 'hospitalization_id'),
  ('adt', 3, 'hospital_id'),
  ('adt', 4, 'in_dttm'),
  ('adt', 5, 'out_dttm'),
  ('adt', 6, 'location_name'),
  ('adt', 7, 'location_category'),
  ('hospitalization', 1, 'patient_id'),
  ('hospitalization', 2, 'hospitalization_id'),
  ('hospitalization', 3, 'hospitalization_joined_id'),
  ('hospitalization', 4, 'admission_dttm'),
  ('hospitalization', 5, 'discharge_dttm'),
  ('hospitalization', 6, 'age_at_admission'),
  ('hospitalization', 7, 'admission_type_name'),
  ('hospitalization', 8, 'admission_type_category'),
  ('hospitalization', 9, 'discharge_name'),
  ('hospitalization', 10, 'discharge_category'),
  ('hospitalization', 11, 'zipcode_nine_digit'),
  ('hospitalization', 12, 'zipcode_five_digit'),
  ('hospitalization', 13, 'census_block_code'),
  ('hospitalization', 14, 'census_block_group_code'),
  ('hospitalization', 15, 'census_tract'),
  ('hospitalization', 16, 'state_code'),
  ('hospitalization', 17, 'county_code'),
  ('labs', 1, 'hospitalization_id'),
  ('labs', 2, 'lab_order_dttm'),
  ('labs', 3, 'lab_collect_dttm'),
  ('labs', 4, 'lab_result_dttm'),
  ('labs', 5, 'lab_order_name'),
  ('labs', 6, 'lab_order_category'),
  ('labs', 7, 'lab_name'),
  ('labs', 8, 'lab_category'),
  ('labs', 9, 'lab_value'),
  ('labs', 10, 'reference_unit'),
  ('labs', 11, 'lab_specimen_name'),
  ('labs', 12, 'lab_specimen_category'),
  ('labs', 13, 'lab_type_name'),
  ('labs', 14, 'lab_loinc_code'),
  ('medication_admin_continuous', 1, 'hospitalization_id'),
  ('medication_admin_continuous', 2, 'med_order_id'),
  ('medication_admin_continuous', 3, 'admin_dttm'),
  ('medication_admin_continuous', 4, 'med_name'),
  ('medication_admin_continuous', 5, 'med_category'),
  ('medication_admin_continuous', 6, 'med_group'),
  ('medication_admin_continuous', 7, 'med_route_name'),
  ('medication_admin_continuous', 8, 'med_route_category'),
  ('medication_admin_continuous', 9, 'med_dose'),
  ('medication_admin_continuous', 10, 'med_dose_unit'),
  ('medication_admin_continuous', 11, 'mar_action_name'),
  ('medication_admin_continuous', 12, 'mar_action_category'),
  ('microbiology_culture', 1, 'hospitalization_id'),
  ('microbiology_culture', 2, 'organism_id'),
  ('microbiology_culture', 3, 'order_dttm'),
  ('microbiology_culture', 4, 'collect_dttm'),
  ('microbiology_culture', 5, 'result_dttm'),
  ('microbiology_culture', 6, 'fluid_name'),
  ('microbiology_culture', 7, 'fluid_category'),
  ('microbiology_culture', 8, 'component_name'),
  ('microbiology_culture', 9, 'component_category'),
  ('microbiology_culture', 10, 'organism_name'),
  ('microbiology_culture', 11, 'organism_category'),
  ('patient', 1, 'patient_id'),
  ('patient', 2, 'race_name'),
  ('patient', 3, 'race_category'),
  ('patient', 4, 'ethnicity_name'),
  ('patient', 5, 'ethnicity_category'),
  ('patient', 6, 'sex_name'),
  ('patient', 7, 'sex_category'),
  ('patient', 8, 'birth_date'),
  ('patient', 9, 'death_dttm'),
  ('patient', 10, 'language_name'),
  ('patient', 11, 'language_category'),
  ('patient_assessments', 1, 'hospitalization_id'),
  ('patient_assessments', 2, 'recorded_dttm'),
  ('patient_assessments', 3, 'assessment_name'),
  ('patient_assessments', 4, 'assessment_category'),
  ('patient_assessments', 5, 'assessment_group'),
  ('patient_assessments', 6, 'numerical_value'),
  ('patient_assessments', 7, 'categorical_value'),
  ('patient_assessments', 8, 'text_value'),
  ('patient_position', 1, 'patient_id'),
  ('patient_position', 2, 'hospitalization_id'),
  ('patient_position', 3, 'recorded_dttm'),
  ('patient_position', 4, 'position_name'),
  ('patient_position', 5, 'position_category'),
  ('respiratory_support', 1, 'hospitalization_id'),
  ('respiratory_support', 2, 'recorded_dttm'),
  ('respiratory_support', 3, 'device_name'),
  ('respiratory_support', 4, 'device_category'),
  ('respiratory_support', 5, 'vent_brand_name'),
  ('respiratory_support', 6, 'mode_name'),
  ('respiratory_support', 7, 'mode_category'),
  ('respiratory_support', 8, 'tracheostomy'),
  ('respiratory_support', 9, 'lpm_set'),
  ('respiratory_support', 10, 'fio2_set'),
  ('respiratory_support', 11, 'tidal_volume_set'),
  ('respiratory_support', 12, 'resp_rate_set'),
  ('respiratory_support', 13, 'pressure_control_set'),
  ('respiratory_support', 14, 'pressure_support_set'),
  ('respiratory_support', 15, 'flow_rate_set'),
  ('respiratory_support', 16, 'peak_inspiratory_pressure_set'),
  ('respiratory_support', 17, 'inspiratory_time_set'),
  ('respiratory_support', 18, 'peep_set'),
  ('respiratory_support', 19, 'tidal_volume_obs'),
  ('respiratory_support', 20, 'resp_rate_obs'),
  ('respiratory_support', 21, 'plateau_pressure_obs'),
  ('respiratory_support', 22, 'peak_inspiratory_pressure_obs'),
  ('respiratory_support', 23, 'peep_obs'),
  ('respiratory_support', 24, 'minute_vent_obs'),
  ('respiratory_support', 25, 'mean_airway_pressure_obs'),
  ('vitals', 1, 'hospitalization_id'),
  ('vitals', 2, 'recorded_dttm'),
  ('vitals', 3, 'vital_name'),
  ('vitals', 4, 'vital_category'),
  ('vitals', 5, 'vital_value'),
  ('vitals', 6, 'meas_site_name')
)
SELECT d.table_name, d.position, d.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c WHERE c.table_name = d.table_name AND c.column_name = d.column_name) AS present
FROM d
