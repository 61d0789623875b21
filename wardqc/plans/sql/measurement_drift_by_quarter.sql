-- Per measurement and quarter: the largest difference between its running share of values and that of the quarter before.
WITH flag AS (
  SELECT count(*) FILTER (WHERE lab_value IS NOT NULL AND NOT regexp_full_match(
           regexp_replace(lab_value, '^\s+|\s+$', '', 'g'),
           '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) = 0 AS all_plain
  FROM labs
), vals AS (
  SELECT 'vitals' AS table_name, vital_category AS category, recorded_dttm AS charted, vital_value AS v FROM vitals
  UNION ALL
  SELECT 'labs', lab_category, lab_result_dttm,
         CASE WHEN (SELECT all_plain FROM flag)
              THEN TRY_CAST(regexp_replace(lab_value, '^\s+|\s+$', '', 'g') AS DOUBLE)
              ELSE TRY_CAST(NULLIF(regexp_extract(lab_value, '([0-9]+[.]?[0-9]*)', 1), '') AS DOUBLE) END
  FROM labs
), counts AS (
  SELECT table_name, category, date_trunc('quarter', charted AT TIME ZONE 'UTC')::DATE AS quarter, v, count(*) AS n
  FROM vals WHERE category IS NOT NULL AND charted IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
), quarters AS (
  SELECT table_name, category, quarter, sum(n) AS total,
         lag(quarter) OVER w AS previous_quarter, lag(sum(n)) OVER w AS previous_total
  FROM counts GROUP BY table_name, category, quarter WINDOW w AS (PARTITION BY table_name, category ORDER BY quarter)
), sides AS (
  SELECT q.table_name, q.category, q.quarter, c.v, c.n AS n, 0 AS previous_n FROM quarters q JOIN counts c USING (table_name, category, quarter)
  UNION ALL
  SELECT q.table_name, q.category, q.quarter, c.v, 0, c.n FROM quarters q
  JOIN counts c ON c.table_name = q.table_name AND c.category = q.category AND c.quarter = q.previous_quarter
), running AS (
  SELECT table_name, category, quarter, v, sum(sum(n)) OVER w AS upto, sum(sum(previous_n)) OVER w AS previous_upto
  FROM sides GROUP BY table_name, category, quarter, v WINDOW w AS (PARTITION BY table_name, category, quarter ORDER BY v)
)
SELECT table_name, category, quarter, previous_quarter, total::BIGINT AS n, previous_total::BIGINT AS previous_n,
       max(abs(upto::DOUBLE / total - previous_upto::DOUBLE / previous_total)) AS distance
FROM quarters JOIN running USING (table_name, category, quarter) WHERE previous_quarter IS NOT NULL GROUP BY ALL
