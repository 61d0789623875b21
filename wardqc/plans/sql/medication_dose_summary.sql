-- Per medication category, any dose unit: n, missing percent of all rows, min, mean, quartiles, max.
WITH s AS (
  SELECT med_category AS category, CASE WHEN isnan(med_dose) THEN NULL ELSE med_dose END AS x FROM medication_admin_continuous
)
SELECT category, count(x) AS n,
       100.0 * (count(*) - count(x)) / (SELECT count(*) FROM medication_admin_continuous) AS missing_pct,
       min(x) AS min, avg(x) AS mean, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM s WHERE category IS NOT NULL GROUP BY category
