-- Vitals with values outside their category's reduced range (and NaN) set to NULL.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (recorded_dttm AT TIME ZONE 'UTC' AS recorded_dttm) FROM (
  WITH r AS (
    SELECT category,
           max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
           min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
    FROM outlier_thresholds WHERE rule_set = 'vitals' GROUP BY category
  ), v AS (
    SELECT *, CASE WHEN isnan(vital_value) THEN NULL ELSE vital_value END AS x FROM vitals
  )
  SELECT v.hospitalization_id, v.recorded_dttm, v.vital_name, v.vital_category,
         CASE WHEN v.x < r.lo OR v.x > r.hi THEN NULL ELSE v.x END AS vital_value,
         v.meas_site_name
  FROM v LEFT JOIN r ON v.vital_category = r.category
)
