-- Every arrived lab row with the first unsigned decimal of its text as lab_value_numeric.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (lab_order_dttm AT TIME ZONE 'UTC' AS lab_order_dttm, lab_collect_dttm AT TIME ZONE 'UTC' AS lab_collect_dttm, lab_result_dttm AT TIME ZONE 'UTC' AS lab_result_dttm) FROM (
  SELECT hospitalization_id, lab_order_dttm, lab_collect_dttm, lab_result_dttm, lab_order_name, lab_order_category, lab_name, lab_category, lab_value, reference_unit, lab_type_name, lab_specimen_name, lab_specimen_category, lab_loinc_code,
         TRY_CAST(NULLIF(regexp_extract(lab_value, '([0-9]+[.]?[0-9]*)', 1), '') AS DOUBLE) AS lab_value_numeric
  FROM labs
)
