-- Labs with lab_value_numeric: plain cast when every value is a plain number, else the first unsigned decimal.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (lab_order_dttm AT TIME ZONE 'UTC' AS lab_order_dttm, lab_collect_dttm AT TIME ZONE 'UTC' AS lab_collect_dttm, lab_result_dttm AT TIME ZONE 'UTC' AS lab_result_dttm) FROM (
  WITH flag AS (
    SELECT count(*) FILTER (WHERE lab_value IS NOT NULL AND NOT regexp_full_match(
             regexp_replace(lab_value, '^\s+|\s+$', '', 'g'),
             '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS all_plain
    FROM labs
  ), l AS (
    SELECT labs.*,
           CASE WHEN (SELECT all_plain FROM flag)
                THEN TRY_CAST(regexp_replace(lab_value, '^\s+|\s+$', '', 'g') AS DOUBLE)
                ELSE TRY_CAST(NULLIF(regexp_extract(lab_value, '([0-9]+[.]?[0-9]*)', 1), '') AS DOUBLE)
           END AS lab_value_numeric
    FROM labs
  )
  SELECT hospitalization_id, lab_order_dttm, lab_collect_dttm, lab_result_dttm, lab_order_name,
         lab_order_category, lab_name, lab_category, lab_value, reference_unit, lab_type_name,
         lab_specimen_name, lab_specimen_category, lab_loinc_code, lab_value_numeric
  FROM l
)
