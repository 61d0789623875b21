-- One row for each stay and hour between its first and last vitals row, with the latest known values.
WITH r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'vitals' GROUP BY category
), v AS (
  SELECT hospitalization_id, date_trunc('hour', recorded_dttm) AS hour, vital_category,
         CASE WHEN isnan(vital_value) OR vital_value < lo OR vital_value > hi THEN NULL ELSE vital_value END AS x
  FROM (SELECT DISTINCT * FROM vitals) LEFT JOIN r ON vital_category = category
), m AS (
  SELECT hospitalization_id, hour, count(*) AS readings,
         avg(x) FILTER (vital_category = 'heart_rate') AS heart_rate, avg(x) FILTER (vital_category = 'sbp') AS sbp,
         avg(x) FILTER (vital_category = 'dbp') AS dbp, avg(x) FILTER (vital_category = 'map') AS map,
         avg(x) FILTER (vital_category = 'respiratory_rate') AS respiratory_rate,
         avg(x) FILTER (vital_category = 'spo2') AS spo2, avg(x) FILTER (vital_category = 'temp_c') AS temp_c
  FROM v GROUP BY ALL
), grid AS (
  SELECT hospitalization_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM m GROUP BY hospitalization_id
), d AS (
  SELECT hospitalization_id, recorded_dttm, min(device_category) AS device_category
  FROM respiratory_support WHERE device_category IS NOT NULL GROUP BY ALL
), g AS (
  SELECT grid.*, grid.hour + INTERVAL 1 HOUR AS until FROM grid
)
SELECT g.hospitalization_id, g.hour, coalesce(readings, 0) AS readings,
       last_value(heart_rate IGNORE NULLS) OVER s AS heart_rate, last_value(sbp IGNORE NULLS) OVER s AS sbp,
       last_value(dbp IGNORE NULLS) OVER s AS dbp, last_value(map IGNORE NULLS) OVER s AS map,
       last_value(respiratory_rate IGNORE NULLS) OVER s AS respiratory_rate,
       last_value(spo2 IGNORE NULLS) OVER s AS spo2, last_value(temp_c IGNORE NULLS) OVER s AS temp_c, d.device_category
FROM g LEFT JOIN m ON g.hospitalization_id = m.hospitalization_id AND g.hour = m.hour
ASOF LEFT JOIN d ON g.hospitalization_id = d.hospitalization_id AND g.until > d.recorded_dttm
WINDOW s AS (PARTITION BY g.hospitalization_id ORDER BY g.hour ROWS UNBOUNDED PRECEDING)
