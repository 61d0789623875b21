-- Outlier cells over all ruled columns and their ratio to rows.
WITH c AS (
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
SELECT total_rows, outlier_cells, CASE WHEN total_rows = 0 THEN NULL ELSE outlier_cells::DOUBLE / total_rows END AS outlier_ratio FROM t
