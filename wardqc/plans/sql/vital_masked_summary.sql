-- Per vital category after masking out-of-range values: n, missing percent, min, mean, quartiles, max.
WITH s AS (
  SELECT vital_category AS category, CASE WHEN isnan(vital_value) THEN NULL ELSE vital_value END AS x FROM (
    SELECT v.vital_category,
           CASE WHEN isnan(v.vital_value) OR v.vital_value < r.lo OR v.vital_value > r.hi THEN NULL ELSE v.vital_value END AS vital_value
    FROM vitals v LEFT JOIN (
      SELECT category,
             max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
             min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
      FROM outlier_thresholds WHERE rule_set = 'vitals' GROUP BY category
    ) r ON v.vital_category = r.category
  ) m
)
SELECT category, count(x) AS n,
       100.0 * (count(*) - count(x)) / (SELECT count(*) FROM vitals) AS missing_pct,
       min(x) AS min, avg(x) AS mean, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM s WHERE category IS NOT NULL GROUP BY category
