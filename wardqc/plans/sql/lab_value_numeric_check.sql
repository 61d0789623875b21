-- Lab rows whose value is null or not a plain number after stripping white space.
WITH c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE lab_value IS NULL OR NOT regexp_full_match(
           regexp_replace(lab_value, '^\s+|\s+$', '', 'g'),
           '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS bad_values
  FROM labs
)
SELECT rows, bad_values, bad_values > 0 AS any_non_numeric, false AS has_numeric_column FROM c
