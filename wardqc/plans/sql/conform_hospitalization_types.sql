-- Hospitalization rows with the age text converted to a whole number, truncated; junk as NULL.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (admission_dttm AT TIME ZONE 'UTC' AS admission_dttm, discharge_dttm AT TIME ZONE 'UTC' AS discharge_dttm) FROM (
  SELECT patient_id,
         hospitalization_id,
         hospitalization_joined_id,
         admission_dttm,
         discharge_dttm,
         CASE WHEN regexp_full_match(regexp_replace(age_at_admission, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+([.][0-9]*)?') THEN trunc(TRY_CAST(regexp_replace(age_at_admission, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 9)))::BIGINT END AS age_at_admission,
         admission_type_name,
         admission_type_category,
         discharge_name,
         discharge_category,
         zipcode_nine_digit,
         zipcode_five_digit,
         census_block_code,
         census_block_group_code,
         census_tract,
         state_code,
         county_code
  FROM hospitalization
)
