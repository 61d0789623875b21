-- Final running totals over all arrived vitals rows.
WITH r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'vitals' GROUP BY category
), t AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE NOT isnan(v.vital_value) AND (v.vital_value < r.lo OR v.vital_value > r.hi)) AS outlier_count
  FROM vitals v LEFT JOIN r ON v.vital_category = r.category
)
SELECT total_rows, outlier_count,
       CASE WHEN total_rows = 0 THEN NULL ELSE outlier_count::DOUBLE / total_rows END AS outlier_ratio
FROM t
