-- Findings of the respiratory_support suite: one row per check with its count and pass/warn status.
SELECT 'respiratory_support' AS table_name, seq::INTEGER AS seq, check_name, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status, n::BIGINT AS n
FROM (
  SELECT 1 AS seq, 'duplicates' AS check_name, (SELECT count(*) FROM respiratory_support) - (SELECT count(*) FROM (SELECT DISTINCT * FROM respiratory_support)) AS n
  UNION ALL
  SELECT 2 AS seq, 'types' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id', 'string'), ('recorded_dttm', 'timestamp'), ('device_name', 'string'), ('device_category', 'string'), ('vent_brand_name', 'string'), ('mode_name', 'string'), ('mode_category', 'string'), ('tracheostomy', 'boolean'), ('lpm_set', 'double'), ('fio2_set', 'double'), ('tidal_volume_set', 'double'), ('resp_rate_set', 'double'), ('pressure_control_set', 'double'), ('pressure_support_set', 'double'), ('flow_rate_set', 'double'), ('peak_inspiratory_pressure_set', 'double'), ('inspiratory_time_set', 'double'), ('peep_set', 'double'), ('tidal_volume_obs', 'double'), ('resp_rate_obs', 'double'), ('plateau_pressure_obs', 'double'), ('peak_inspiratory_pressure_obs', 'double'), ('peep_obs', 'double'), ('minute_vent_obs', 'double'), ('mean_airway_pressure_obs', 'double')) d(column_name, expected) JOIN (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual FROM information_schema.columns WHERE table_name = 'respiratory_support') a USING (column_name) WHERE a.actual <> d.expected) AS n
  UNION ALL
  SELECT 3 AS seq, 'required_columns' AS check_name, (SELECT count(*) FROM (VALUES ('hospitalization_id'), ('recorded_dttm'), ('device_name'), ('device_category'), ('vent_brand_name'), ('mode_name'), ('mode_category'), ('tracheostomy'), ('lpm_set'), ('fio2_set'), ('tidal_volume_set'), ('resp_rate_set'), ('pressure_control_set'), ('pressure_support_set'), ('flow_rate_set'), ('peak_inspiratory_pressure_set'), ('inspiratory_time_set'), ('peep_set'), ('tidal_volume_obs'), ('resp_rate_obs'), ('plateau_pressure_obs'), ('peak_inspiratory_pressure_obs'), ('peep_obs'), ('minute_vent_obs'), ('mean_airway_pressure_obs')) d(column_name) WHERE column_name NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'respiratory_support')) AS n
  UNION ALL
  SELECT 4 AS seq, 'outliers' AS check_name, (SELECT outlier_cells FROM (WITH c AS (
SELECT hospitalization_id,
       recorded_dttm,
       device_name,
       device_category,
       vent_brand_name,
       mode_name,
       mode_category,
       CASE WHEN lower(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g')) = 'true' THEN true WHEN lower(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g')) = 'false' THEN false WHEN regexp_full_match(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND NOT isnan(TRY_CAST(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g') AS DOUBLE) <> 0 END AS tracheostomy,
       CASE WHEN isnan(lpm_set) THEN NULL ELSE lpm_set END AS lpm_set,
       CASE WHEN isnan(fio2_set) THEN NULL ELSE fio2_set END AS fio2_set,
       CASE WHEN isnan(tidal_volume_set) THEN NULL ELSE tidal_volume_set END AS tidal_volume_set,
       CASE WHEN isnan(resp_rate_set) THEN NULL ELSE resp_rate_set END AS resp_rate_set,
       CASE WHEN isnan(pressure_control_set) THEN NULL ELSE pressure_control_set END AS pressure_control_set,
       CASE WHEN isnan(pressure_support_set) THEN NULL ELSE pressure_support_set END AS pressure_support_set,
       CASE WHEN isnan(flow_rate_set) THEN NULL ELSE flow_rate_set END AS flow_rate_set,
       CASE WHEN isnan(peak_inspiratory_pressure_set) THEN NULL ELSE peak_inspiratory_pressure_set END AS peak_inspiratory_pressure_set,
       CASE WHEN isnan(inspiratory_time_set) THEN NULL ELSE inspiratory_time_set END AS inspiratory_time_set,
       CASE WHEN isnan(peep_set) THEN NULL ELSE peep_set END AS peep_set,
       CASE WHEN isnan(tidal_volume_obs) THEN NULL ELSE tidal_volume_obs END AS tidal_volume_obs,
       CASE WHEN isnan(resp_rate_obs) THEN NULL ELSE resp_rate_obs END AS resp_rate_obs,
       CASE WHEN isnan(plateau_pressure_obs) THEN NULL ELSE plateau_pressure_obs END AS plateau_pressure_obs,
       CASE WHEN isnan(peak_inspiratory_pressure_obs) THEN NULL ELSE peak_inspiratory_pressure_obs END AS peak_inspiratory_pressure_obs,
       CASE WHEN isnan(peep_obs) THEN NULL ELSE peep_obs END AS peep_obs,
       CASE WHEN isnan(minute_vent_obs) THEN NULL ELSE minute_vent_obs END AS minute_vent_obs,
       CASE WHEN isnan(mean_airway_pressure_obs) THEN NULL ELSE mean_airway_pressure_obs END AS mean_airway_pressure_obs
FROM respiratory_support
), r AS (
  SELECT category,
         max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'respiratory_support' GROUP BY category
), t AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE (lpm_set < (SELECT lo FROM r WHERE category = 'lpm_set') OR lpm_set > (SELECT hi FROM r WHERE category = 'lpm_set'))) + count(*) FILTER (WHERE (fio2_set < (SELECT lo FROM r WHERE category = 'fio2_set') OR fio2_set > (SELECT hi FROM r WHERE category = 'fio2_set'))) + count(*) FILTER (WHERE (tidal_volume_set < (SELECT lo FROM r WHERE category = 'tidal_volume_set') OR tidal_volume_set > (SELECT hi FROM r WHERE category = 'tidal_volume_set'))) + count(*) FILTER (WHERE (resp_rate_set < (SELECT lo FROM r WHERE category = 'resp_rate_set') OR resp_rate_set > (SELECT hi FROM r WHERE category = 'resp_rate_set'))) + count(*) FILTER (WHERE (pressure_control_set < (SELECT lo FROM r WHERE category = 'pressure_control_set') OR pressure_control_set > (SELECT hi FROM r WHERE category = 'pressure_control_set'))) + count(*) FILTER (WHERE (pressure_support_set < (SELECT lo FROM r WHERE category = 'pressure_support_set') OR pressure_support_set > (SELECT hi FROM r WHERE category = 'pressure_support_set'))) + count(*) FILTER (WHERE (flow_rate_set < (SELECT lo FROM r WHERE category = 'flow_rate_set') OR flow_rate_set > (SELECT hi FROM r WHERE category = 'flow_rate_set'))) + count(*) FILTER (WHERE (peak_inspiratory_pressure_set < (SELECT lo FROM r WHERE category = 'peak_inspiratory_pressure_set') OR peak_inspiratory_pressure_set > (SELECT hi FROM r WHERE category = 'peak_inspiratory_pressure_set'))) + count(*) FILTER (WHERE (inspiratory_time_set < (SELECT lo FROM r WHERE category = 'inspiratory_time_set') OR inspiratory_time_set > (SELECT hi FROM r WHERE category = 'inspiratory_time_set'))) + count(*) FILTER (WHERE (peep_set < (SELECT lo FROM r WHERE category = 'peep_set') OR peep_set > (SELECT hi FROM r WHERE category = 'peep_set'))) + count(*) FILTER (WHERE (tidal_volume_obs < (SELECT lo FROM r WHERE category = 'tidal_volume_obs') OR tidal_volume_obs > (SELECT hi FROM r WHERE category = 'tidal_volume_obs'))) + count(*) FILTER (WHERE (resp_rate_obs < (SELECT lo FROM r WHERE category = 'resp_rate_obs') OR resp_rate_obs > (SELECT hi FROM r WHERE category = 'resp_rate_obs'))) + count(*) FILTER (WHERE (plateau_pressure_obs < (SELECT lo FROM r WHERE category = 'plateau_pressure_obs') OR plateau_pressure_obs > (SELECT hi FROM r WHERE category = 'plateau_pressure_obs'))) + count(*) FILTER (WHERE (peak_inspiratory_pressure_obs < (SELECT lo FROM r WHERE category = 'peak_inspiratory_pressure_obs') OR peak_inspiratory_pressure_obs > (SELECT hi FROM r WHERE category = 'peak_inspiratory_pressure_obs'))) + count(*) FILTER (WHERE (peep_obs < (SELECT lo FROM r WHERE category = 'peep_obs') OR peep_obs > (SELECT hi FROM r WHERE category = 'peep_obs'))) + count(*) FILTER (WHERE (minute_vent_obs < (SELECT lo FROM r WHERE category = 'minute_vent_obs') OR minute_vent_obs > (SELECT hi FROM r WHERE category = 'minute_vent_obs'))) + count(*) FILTER (WHERE (mean_airway_pressure_obs < (SELECT lo FROM r WHERE category = 'mean_airway_pressure_obs') OR mean_airway_pressure_obs > (SELECT hi FROM r WHERE category = 'mean_airway_pressure_obs'))) AS outlier_cells FROM c
)
SELECT total_rows, outlier_cells, CASE WHEN total_rows = 0 THEN NULL ELSE outlier_cells::DOUBLE / total_rows END AS outlier_ratio FROM t)) AS n
  UNION ALL
  SELECT 5 AS seq, 'missingness' AS check_name, (SELECT count(*) FROM (SELECT 'respiratory_support' AS table_name, 'hospitalization_id' AS column_name, count(*) FILTER (WHERE hospitalization_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hospitalization_id IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'recorded_dttm' AS column_name, count(*) FILTER (WHERE recorded_dttm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE recorded_dttm IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'device_name' AS column_name, count(*) FILTER (WHERE device_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE device_name IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'device_category' AS column_name, count(*) FILTER (WHERE device_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE device_category IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'vent_brand_name' AS column_name, count(*) FILTER (WHERE vent_brand_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE vent_brand_name IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'mode_name' AS column_name, count(*) FILTER (WHERE mode_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mode_name IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'mode_category' AS column_name, count(*) FILTER (WHERE mode_category IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mode_category IS NULL) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'tracheostomy' AS column_name, count(*) FILTER (WHERE tracheostomy IS NULL OR NOT (lower(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g')) IN ('true', 'false') OR (regexp_full_match(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND NOT isnan(TRY_CAST(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g') AS DOUBLE))))) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE tracheostomy IS NULL OR NOT (lower(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g')) IN ('true', 'false') OR (regexp_full_match(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND NOT isnan(TRY_CAST(regexp_replace(tracheostomy, '^\s+|\s+$', '', 'g') AS DOUBLE))))) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'lpm_set' AS column_name, count(*) FILTER (WHERE lpm_set IS NULL OR isnan(lpm_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE lpm_set IS NULL OR isnan(lpm_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'fio2_set' AS column_name, count(*) FILTER (WHERE fio2_set IS NULL OR isnan(fio2_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE fio2_set IS NULL OR isnan(fio2_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'tidal_volume_set' AS column_name, count(*) FILTER (WHERE tidal_volume_set IS NULL OR isnan(tidal_volume_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE tidal_volume_set IS NULL OR isnan(tidal_volume_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'resp_rate_set' AS column_name, count(*) FILTER (WHERE resp_rate_set IS NULL OR isnan(resp_rate_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE resp_rate_set IS NULL OR isnan(resp_rate_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'pressure_control_set' AS column_name, count(*) FILTER (WHERE pressure_control_set IS NULL OR isnan(pressure_control_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE pressure_control_set IS NULL OR isnan(pressure_control_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'pressure_support_set' AS column_name, count(*) FILTER (WHERE pressure_support_set IS NULL OR isnan(pressure_support_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE pressure_support_set IS NULL OR isnan(pressure_support_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'flow_rate_set' AS column_name, count(*) FILTER (WHERE flow_rate_set IS NULL OR isnan(flow_rate_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE flow_rate_set IS NULL OR isnan(flow_rate_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'peak_inspiratory_pressure_set' AS column_name, count(*) FILTER (WHERE peak_inspiratory_pressure_set IS NULL OR isnan(peak_inspiratory_pressure_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE peak_inspiratory_pressure_set IS NULL OR isnan(peak_inspiratory_pressure_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'inspiratory_time_set' AS column_name, count(*) FILTER (WHERE inspiratory_time_set IS NULL OR isnan(inspiratory_time_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE inspiratory_time_set IS NULL OR isnan(inspiratory_time_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'peep_set' AS column_name, count(*) FILTER (WHERE peep_set IS NULL OR isnan(peep_set)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE peep_set IS NULL OR isnan(peep_set)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'tidal_volume_obs' AS column_name, count(*) FILTER (WHERE tidal_volume_obs IS NULL OR isnan(tidal_volume_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE tidal_volume_obs IS NULL OR isnan(tidal_volume_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'resp_rate_obs' AS column_name, count(*) FILTER (WHERE resp_rate_obs IS NULL OR isnan(resp_rate_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE resp_rate_obs IS NULL OR isnan(resp_rate_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'plateau_pressure_obs' AS column_name, count(*) FILTER (WHERE plateau_pressure_obs IS NULL OR isnan(plateau_pressure_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE plateau_pressure_obs IS NULL OR isnan(plateau_pressure_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'peak_inspiratory_pressure_obs' AS column_name, count(*) FILTER (WHERE peak_inspiratory_pressure_obs IS NULL OR isnan(peak_inspiratory_pressure_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE peak_inspiratory_pressure_obs IS NULL OR isnan(peak_inspiratory_pressure_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'peep_obs' AS column_name, count(*) FILTER (WHERE peep_obs IS NULL OR isnan(peep_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE peep_obs IS NULL OR isnan(peep_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'minute_vent_obs' AS column_name, count(*) FILTER (WHERE minute_vent_obs IS NULL OR isnan(minute_vent_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE minute_vent_obs IS NULL OR isnan(minute_vent_obs)) / count(*) END AS missing_pct FROM respiratory_support
UNION ALL
SELECT 'respiratory_support' AS table_name, 'mean_airway_pressure_obs' AS column_name, count(*) FILTER (WHERE mean_airway_pressure_obs IS NULL OR isnan(mean_airway_pressure_obs)) AS missing_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE mean_airway_pressure_obs IS NULL OR isnan(mean_airway_pressure_obs)) / count(*) END AS missing_pct FROM respiratory_support) WHERE missing_count > 0) AS n
) f
