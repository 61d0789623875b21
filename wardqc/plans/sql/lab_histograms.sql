-- 30-bin histograms of masked numeric lab results per category, empty bins included.
WITH f AS (
  SELECT category, x FROM (SELECT lab_category AS category, lab_value_numeric AS x FROM (WITH flag AS (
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
), r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'labs' GROUP BY category
)
SELECT l.hospitalization_id, l.lab_result_dttm, l.lab_category, l.lab_value,
       CASE WHEN (l.lab_value_numeric < r.lo OR l.lab_value_numeric > r.hi) THEN NULL ELSE l.lab_value_numeric END AS lab_value_numeric
FROM l LEFT JOIN r ON l.lab_category = r.category) ml) v WHERE category IS NOT NULL AND x IS NOT NULL AND isfinite(x)
), s AS (
  SELECT category,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM f GROUP BY category
), s2 AS (
  SELECT category, lo, (hi - lo) / 30.0 AS step FROM s
), b AS (
  SELECT f.category, f.x, s2.lo, s2.step, least(floor((f.x - s2.lo) / s2.step), 29)::INTEGER AS i0
  FROM f JOIN s2 USING (category)
), c AS (
  SELECT category,
         CASE WHEN x < lo + i0 * step THEN i0 - 1
              WHEN x >= lo + (i0 + 1) * step AND i0 < 29 THEN i0 + 1
              ELSE i0 END AS bin
  FROM b
), n AS (
  SELECT category, bin, count(*) AS n FROM c GROUP BY category, bin
)
SELECT s2.category, g.bin::INTEGER AS bin, s2.lo + g.bin * s2.step AS bin_lower,
       s2.lo + (g.bin + 1) * s2.step AS bin_upper, coalesce(n.n, 0) AS n
FROM s2 CROSS JOIN (SELECT range AS bin FROM range(30)) g
LEFT JOIN n ON n.category = s2.category AND n.bin = g.bin
