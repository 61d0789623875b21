-- Per ruled vital category with outliers: limits, count and percent of all vitals rows.
WITH r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'vitals' GROUP BY category
)
SELECT r.category, r.lo AS lower_limit, r.hi AS upper_limit, count(*) AS outlier_count,
       100.0 * count(*) / (SELECT count(*) FROM vitals) AS outlier_pct
FROM vitals v JOIN r ON v.vital_category = r.category
WHERE NOT isnan(v.vital_value) AND (v.vital_value < r.lo OR v.vital_value > r.hi)
GROUP BY r.category, r.lo, r.hi
