-- Per table and column: values missing after type conformance (NULL, NaN or failed conversion).
SELECT 'adt' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'hospital_id' AS column_name, count(*) FILTER (WHERE hospital_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospital_id IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'in_dttm' AS column_name, count(*) FILTER (WHERE in_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE in_dttm IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'out_dttm' AS column_name, count(*) FILTER (WHERE out_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE out_dttm IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'location_name' AS column_name, count(*) FILTER (WHERE location_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE location_name IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'adt' AS table_name, 'location_category' AS column_name, count(*) FILTER (WHERE location_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE location_category IS NULL) / count(*) END AS missing_pct FROM adt
UNION ALL
SELECT 'hospitalization' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE patient_id IS NULL) / count(*) END AS missing_pct FROM hospitalization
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
SELECT 'hospitalization' AS table_name, 'county_code' AS column_name, count(*) FILTER (WHERE county_code IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE county_code IS NULL) / count(*) END AS missing_pct FROM hospitalization
UNION ALL
SELECT 'labs' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM labs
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
SELECT 'labs' AS table_name, 'lab_loinc_code' AS column_name, count(*) FILTER (WHERE lab_loinc_code IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lab_loinc_code IS NULL) / count(*) END AS missing_pct FROM labs
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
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
SELECT 'medication_admin_continuous' AS table_name, 'mar_action_category' AS column_name, count(*) FILTER (WHERE mar_action_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mar_action_category IS NULL) / count(*) END AS missing_pct FROM medication_admin_continuous
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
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
SELECT 'microbiology_culture' AS table_name, 'organism_category' AS column_name, count(*) FILTER (WHERE organism_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE organism_category IS NULL) / count(*) END AS missing_pct FROM microbiology_culture
UNION ALL
SELECT 'patient' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE patient_id IS NULL) / count(*) END AS missing_pct FROM patient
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
SELECT 'patient' AS table_name, 'language_category' AS column_name, count(*) FILTER (WHERE language_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE language_category IS NULL) / count(*) END AS missing_pct FROM patient
UNION ALL
SELECT 'patient_assessments' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM patient_assessments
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
SELECT 'patient_assessments' AS table_name, 'text_value' AS column_name, count(*) FILTER (WHERE text_value IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE text_value IS NULL) / count(*) END AS missing_pct FROM patient_assessments
UNION ALL
SELECT 'patient_position' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE patient_id IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'recorded_dttm' AS column_name, count(*) FILTER (WHERE recorded_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE recorded_dttm IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'position_name' AS column_name, count(*) FILTER (WHERE position_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE position_name IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'patient_position' AS table_name, 'position_category' AS column_name, count(*) FILTER (WHERE position_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE position_category IS NULL) / count(*) END AS missing_pct FROM patient_position
UNION ALL
SELECT 'respiratory_support' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM respiratory_support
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
SELECT 'respiratory_support' AS table_name, 'mean_airway_pressure_obs' AS column_name, count(*) FILTER (WHERE mean_airway_pressure_obs IS NULL OR isnan(mean_airway_pressure_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mean_airway_pressure_obs IS NULL OR isnan(mean_airway_pressure_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'vitals' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'recorded_dttm' AS column_name, count(*) FILTER (WHERE recorded_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE recorded_dttm IS NULL) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'vital_name' AS column_name, count(*) FILTER (WHERE vital_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE vital_name IS NULL) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'vital_category' AS column_name, count(*) FILTER (WHERE vital_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE vital_category IS NULL) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'vital_value' AS column_name, count(*) FILTER (WHERE vital_value IS NULL OR isnan(vital_value)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE vital_value IS NULL OR isnan(vital_value)) / count(*) END AS missing_pct FROM vitals
UNION ALL
SELECT 'vitals' AS table_name, 'meas_site_name' AS column_name, count(*) FILTER (WHERE meas_site_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE meas_site_name IS NULL) / count(*) END AS missing_pct FROM vitals
