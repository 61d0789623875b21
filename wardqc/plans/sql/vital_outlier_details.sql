-- Each vital reading outside its category's reduced range, with the limits.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (recorded_dttm AT TIME ZONE 'UTC' AS recorded_dttm) FROM (
  WITH r AS (
    SELECT category,
           max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
           min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
    FROM outlier_thresholds WHERE rule_set = 'vitals' GROUP BY category
  )
  SELECT v.hospitalization_id, v.recorded_dttm, v.vital_category, v.vital_value,
         r.lo AS lower_limit, r.hi AS upper_limit
  FROM vitals v JOIN r ON v.vital_category = r.category
  WHERE NOT isnan(v.vital_value) AND (v.vital_value < r.lo OR v.vital_value > r.hi)
)
