-- Per assessment category: n, missing percent of all rows, min, mean, quartiles, max of numeric scores.
WITH s AS (
  SELECT assessment_category AS category, CASE WHEN isnan(numerical_value) THEN NULL ELSE numerical_value END AS x FROM patient_assessments
)
SELECT category, count(x) AS n,
       100.0 * (count(*) - count(x)) / (SELECT count(*) FROM patient_assessments) AS missing_pct,
       min(x) AS min, avg(x) AS mean, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM s WHERE category IS NOT NULL GROUP BY category
