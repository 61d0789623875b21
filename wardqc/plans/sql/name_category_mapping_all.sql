-- Per table and name/category column pair: counts of each non-null value combination.
SELECT 'adt' AS table_name, 'location_name' AS name_column, 'location_category' AS category_column, location_name AS name, location_category AS category, count(*) AS counts FROM adt WHERE location_name IS NOT NULL AND location_category IS NOT NULL GROUP BY location_name, location_category
UNION ALL
SELECT 'hospitalization' AS table_name, 'admission_type_name' AS name_column, 'admission_type_category' AS category_column, admission_type_name AS name, admission_type_category AS category, count(*) AS counts FROM hospitalization WHERE admission_type_name IS NOT NULL AND admission_type_category IS NOT NULL GROUP BY admission_type_name, admission_type_category
UNION ALL
SELECT 'hospitalization' AS table_name, 'discharge_name' AS name_column, 'discharge_category' AS category_column, discharge_name AS name, discharge_category AS category, count(*) AS counts FROM hospitalization WHERE discharge_name IS NOT NULL AND discharge_category IS NOT NULL GROUP BY discharge_name, discharge_category
UNION ALL
SELECT 'labs' AS table_name, 'lab_order_name' AS name_column, 'lab_order_category' AS category_column, lab_order_name AS name, lab_order_category AS category, count(*) AS counts FROM labs WHERE lab_order_name IS NOT NULL AND lab_order_category IS NOT NULL GROUP BY lab_order_name, lab_order_category
UNION ALL
SELECT 'labs' AS table_name, 'lab_name' AS name_column, 'lab_category' AS category_column, lab_name AS name, lab_category AS category, count(*) AS counts FROM labs WHERE lab_name IS NOT NULL AND lab_category IS NOT NULL GROUP BY lab_name, lab_category
UNION ALL
SELECT 'labs' AS table_name, 'lab_specimen_name' AS name_column, 'lab_specimen_category' AS category_column, lab_specimen_name AS name, lab_specimen_category AS category, count(*) AS counts FROM labs WHERE lab_specimen_name IS NOT NULL AND lab_specimen_category IS NOT NULL GROUP BY lab_specimen_name, lab_specimen_category
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_name' AS name_column, 'med_category' AS category_column, med_name AS name, med_category AS category, count(*) AS counts FROM medication_admin_continuous WHERE med_name IS NOT NULL AND med_category IS NOT NULL GROUP BY med_name, med_category
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'med_route_name' AS name_column, 'med_route_category' AS category_column, med_route_name AS name, med_route_category AS category, count(*) AS counts FROM medication_admin_continuous WHERE med_route_name IS NOT NULL AND med_route_category IS NOT NULL GROUP BY med_route_name, med_route_category
UNION ALL
SELECT 'medication_admin_continuous' AS table_name, 'mar_action_name' AS name_column, 'mar_action_category' AS category_column, mar_action_name AS name, mar_action_category AS category, count(*) AS counts FROM medication_admin_continuous WHERE mar_action_name IS NOT NULL AND mar_action_category IS NOT NULL GROUP BY mar_action_name, mar_action_category
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'fluid_name' AS name_column, 'fluid_category' AS category_column, fluid_name AS name, fluid_category AS category, count(*) AS counts FROM microbiology_culture WHERE fluid_name IS NOT NULL AND fluid_category IS NOT NULL GROUP BY fluid_name, fluid_category
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'component_name' AS name_column, 'component_category' AS category_column, component_name AS name, component_category AS category, count(*) AS counts FROM microbiology_culture WHERE component_name IS NOT NULL AND component_category IS NOT NULL GROUP BY component_name, component_category
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'organism_name' AS name_column, 'organism_category' AS category_column, organism_name AS name, organism_category AS category, count(*) AS counts FROM microbiology_culture WHERE organism_name IS NOT NULL AND organism_category IS NOT NULL GROUP BY organism_name, organism_category
UNION ALL
SELECT 'patient' AS table_name, 'race_name' AS name_column, 'race_category' AS category_column, race_name AS name, race_category AS category, count(*) AS counts FROM patient WHERE race_name IS NOT NULL AND race_category IS NOT NULL GROUP BY race_name, race_category
UNION ALL
SELECT 'patient' AS table_name, 'ethnicity_name' AS name_column, 'ethnicity_category' AS category_column, ethnicity_name AS name, ethnicity_category AS category, count(*) AS counts FROM patient WHERE ethnicity_name IS NOT NULL AND ethnicity_category IS NOT NULL GROUP BY ethnicity_name, ethnicity_category
UNION ALL
SELECT 'patient' AS table_name, 'sex_name' AS name_column, 'sex_category' AS category_column, sex_name AS name, sex_category AS category, count(*) AS counts FROM patient WHERE sex_name IS NOT NULL AND sex_category IS NOT NULL GROUP BY sex_name, sex_category
UNION ALL
SELECT 'patient' AS table_name, 'language_name' AS name_column, 'language_category' AS category_column, language_name AS name, language_category AS category, count(*) AS counts FROM patient WHERE language_name IS NOT NULL AND language_category IS NOT NULL GROUP BY language_name, language_category
UNION ALL
SELECT 'patient_assessments' AS table_name, 'assessment_name' AS name_column, 'assessment_category' AS category_column, assessment_name AS name, assessment_category AS category, count(*) AS counts FROM patient_assessments WHERE assessment_name IS NOT NULL AND assessment_category IS NOT NULL GROUP BY assessment_name, assessment_category
UNION ALL
SELECT 'patient_position' AS table_name, 'position_name' AS name_column, 'position_category' AS category_column, position_name AS name, position_category AS category, count(*) AS counts FROM patient_position WHERE position_name IS NOT NULL AND position_category IS NOT NULL GROUP BY position_name, position_category
UNION ALL
SELECT 'respiratory_support' AS table_name, 'device_name' AS name_column, 'device_category' AS category_column, device_name AS name, device_category AS category, count(*) AS counts FROM respiratory_support WHERE device_name IS NOT NULL AND device_category IS NOT NULL GROUP BY device_name, device_category
UNION ALL
SELECT 'respiratory_support' AS table_name, 'mode_name' AS name_column, 'mode_category' AS category_column, mode_name AS name, mode_category AS category, count(*) AS counts FROM respiratory_support WHERE mode_name IS NOT NULL AND mode_category IS NOT NULL GROUP BY mode_name, mode_category
UNION ALL
SELECT 'vitals' AS table_name, 'vital_name' AS name_column, 'vital_category' AS category_column, vital_name AS name, vital_category AS category, count(*) AS counts FROM vitals WHERE vital_name IS NOT NULL AND vital_category IS NOT NULL GROUP BY vital_name, vital_category
