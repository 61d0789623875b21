-- Final per-category summary over all arrived vitals rows.
WITH s AS (
  SELECT vital_category AS category, CASE WHEN isnan(vital_value) THEN NULL ELSE vital_value END AS x FROM vitals
)
SELECT category, count(x) AS n,
       100.0 * (count(*) - count(x)) / (SELECT count(*) FROM vitals) AS missing_pct,
       min(x) AS min, avg(x) AS mean, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM s WHERE category IS NOT NULL GROUP BY category
