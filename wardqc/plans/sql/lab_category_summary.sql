-- Per lab category, unmasked derived values: n, missing percent of all rows, min, mean, quartiles, max.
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
)
SELECT lab_category AS category, count(lab_value_numeric) AS n,
       100.0 * (count(*) - count(lab_value_numeric)) / (SELECT count(*) FROM labs) AS missing_pct,
       min(lab_value_numeric) AS min, avg(lab_value_numeric) AS mean,
       quantile_cont(lab_value_numeric, 0.25) AS q1, quantile_cont(lab_value_numeric, 0.5) AS median,
       quantile_cont(lab_value_numeric, 0.75) AS q3, max(lab_value_numeric) AS max
FROM l WHERE lab_category IS NOT NULL GROUP BY lab_category
