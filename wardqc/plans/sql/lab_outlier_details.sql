-- Each lab result outside its category's reduced range, with the limits.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (lab_result_dttm AT TIME ZONE 'UTC' AS lab_result_dttm) FROM (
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
  ), r AS (
    SELECT category,
           max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
           min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
    FROM outlier_thresholds WHERE rule_set = 'labs' GROUP BY category
  )
  SELECT l.hospitalization_id, l.lab_result_dttm, l.lab_category, l.lab_value, l.lab_value_numeric,
         r.lo AS lower_limit, r.hi AS upper_limit
  FROM l JOIN r ON l.lab_category = r.category
  WHERE (l.lab_value_numeric < r.lo OR l.lab_value_numeric > r.hi)
)
