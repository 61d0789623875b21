-- Vitals rows by the location stay that covers them: all, without a value, and outside their range.
WITH r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'vitals' GROUP BY category
), v AS (
  SELECT row_number() OVER () AS id, hospitalization_id, recorded_dttm,
         vital_value IS NULL OR isnan(vital_value) AS missing,
         coalesce(NOT isnan(vital_value) AND (vital_value < lo OR vital_value > hi), false) AS outlier
  FROM vitals LEFT JOIN r ON vital_category = category
), located AS (
  SELECT v.*, a.in_dttm IS NOT NULL AS in_location, a.hospital_id, a.location_category,
         row_number() OVER (PARTITION BY v.id ORDER BY a.in_dttm DESC NULLS LAST, a.hospital_id NULLS LAST, a.location_category NULLS LAST) AS place
  FROM v LEFT JOIN adt a ON a.hospitalization_id = v.hospitalization_id AND a.in_dttm <= v.recorded_dttm
                        AND (v.recorded_dttm < a.out_dttm OR a.out_dttm IS NULL)
)
SELECT in_location, hospital_id, location_category, count(*) AS readings,
       count(*) FILTER (WHERE missing) AS missing_values, count(*) FILTER (WHERE outlier) AS outliers
FROM located WHERE place = 1 GROUP BY ALL
