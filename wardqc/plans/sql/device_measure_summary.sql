-- Per device category and measure after masking: count, mean, sample std, min, quartiles, max.
WITH c AS (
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
  )
  SELECT hospitalization_id,
         recorded_dttm,
         device_name,
         device_category,
         vent_brand_name,
         mode_name,
         mode_category,
         tracheostomy,
         CASE WHEN (lpm_set < (SELECT lo FROM r WHERE category = 'lpm_set') OR lpm_set > (SELECT hi FROM r WHERE category = 'lpm_set')) THEN NULL ELSE lpm_set END AS lpm_set,
         CASE WHEN (fio2_set < (SELECT lo FROM r WHERE category = 'fio2_set') OR fio2_set > (SELECT hi FROM r WHERE category = 'fio2_set')) THEN NULL ELSE fio2_set END AS fio2_set,
         CASE WHEN (tidal_volume_set < (SELECT lo FROM r WHERE category = 'tidal_volume_set') OR tidal_volume_set > (SELECT hi FROM r WHERE category = 'tidal_volume_set')) THEN NULL ELSE tidal_volume_set END AS tidal_volume_set,
         CASE WHEN (resp_rate_set < (SELECT lo FROM r WHERE category = 'resp_rate_set') OR resp_rate_set > (SELECT hi FROM r WHERE category = 'resp_rate_set')) THEN NULL ELSE resp_rate_set END AS resp_rate_set,
         CASE WHEN (pressure_control_set < (SELECT lo FROM r WHERE category = 'pressure_control_set') OR pressure_control_set > (SELECT hi FROM r WHERE category = 'pressure_control_set')) THEN NULL ELSE pressure_control_set END AS pressure_control_set,
         CASE WHEN (pressure_support_set < (SELECT lo FROM r WHERE category = 'pressure_support_set') OR pressure_support_set > (SELECT hi FROM r WHERE category = 'pressure_support_set')) THEN NULL ELSE pressure_support_set END AS pressure_support_set,
         CASE WHEN (flow_rate_set < (SELECT lo FROM r WHERE category = 'flow_rate_set') OR flow_rate_set > (SELECT hi FROM r WHERE category = 'flow_rate_set')) THEN NULL ELSE flow_rate_set END AS flow_rate_set,
         CASE WHEN (peak_inspiratory_pressure_set < (SELECT lo FROM r WHERE category = 'peak_inspiratory_pressure_set') OR peak_inspiratory_pressure_set > (SELECT hi FROM r WHERE category = 'peak_inspiratory_pressure_set')) THEN NULL ELSE peak_inspiratory_pressure_set END AS peak_inspiratory_pressure_set,
         CASE WHEN (inspiratory_time_set < (SELECT lo FROM r WHERE category = 'inspiratory_time_set') OR inspiratory_time_set > (SELECT hi FROM r WHERE category = 'inspiratory_time_set')) THEN NULL ELSE inspiratory_time_set END AS inspiratory_time_set,
         CASE WHEN (peep_set < (SELECT lo FROM r WHERE category = 'peep_set') OR peep_set > (SELECT hi FROM r WHERE category = 'peep_set')) THEN NULL ELSE peep_set END AS peep_set,
         CASE WHEN (tidal_volume_obs < (SELECT lo FROM r WHERE category = 'tidal_volume_obs') OR tidal_volume_obs > (SELECT hi FROM r WHERE category = 'tidal_volume_obs')) THEN NULL ELSE tidal_volume_obs END AS tidal_volume_obs,
         CASE WHEN (resp_rate_obs < (SELECT lo FROM r WHERE category = 'resp_rate_obs') OR resp_rate_obs > (SELECT hi FROM r WHERE category = 'resp_rate_obs')) THEN NULL ELSE resp_rate_obs END AS resp_rate_obs,
         CASE WHEN (plateau_pressure_obs < (SELECT lo FROM r WHERE category = 'plateau_pressure_obs') OR plateau_pressure_obs > (SELECT hi FROM r WHERE category = 'plateau_pressure_obs')) THEN NULL ELSE plateau_pressure_obs END AS plateau_pressure_obs,
         CASE WHEN (peak_inspiratory_pressure_obs < (SELECT lo FROM r WHERE category = 'peak_inspiratory_pressure_obs') OR peak_inspiratory_pressure_obs > (SELECT hi FROM r WHERE category = 'peak_inspiratory_pressure_obs')) THEN NULL ELSE peak_inspiratory_pressure_obs END AS peak_inspiratory_pressure_obs,
         CASE WHEN (peep_obs < (SELECT lo FROM r WHERE category = 'peep_obs') OR peep_obs > (SELECT hi FROM r WHERE category = 'peep_obs')) THEN NULL ELSE peep_obs END AS peep_obs,
         CASE WHEN (minute_vent_obs < (SELECT lo FROM r WHERE category = 'minute_vent_obs') OR minute_vent_obs > (SELECT hi FROM r WHERE category = 'minute_vent_obs')) THEN NULL ELSE minute_vent_obs END AS minute_vent_obs,
         CASE WHEN (mean_airway_pressure_obs < (SELECT lo FROM r WHERE category = 'mean_airway_pressure_obs') OR mean_airway_pressure_obs > (SELECT hi FROM r WHERE category = 'mean_airway_pressure_obs')) THEN NULL ELSE mean_airway_pressure_obs END AS mean_airway_pressure_obs
  FROM c
), u AS (
SELECT device_category, 'tracheostomy' AS attribute, CASE WHEN tracheostomy THEN 1.0 WHEN NOT tracheostomy THEN 0.0 END::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'lpm_set' AS attribute, lpm_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'fio2_set' AS attribute, fio2_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'tidal_volume_set' AS attribute, tidal_volume_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'resp_rate_set' AS attribute, resp_rate_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'pressure_control_set' AS attribute, pressure_control_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'pressure_support_set' AS attribute, pressure_support_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'flow_rate_set' AS attribute, flow_rate_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'peak_inspiratory_pressure_set' AS attribute, peak_inspiratory_pressure_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'inspiratory_time_set' AS attribute, inspiratory_time_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'peep_set' AS attribute, peep_set::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'tidal_volume_obs' AS attribute, tidal_volume_obs::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'resp_rate_obs' AS attribute, resp_rate_obs::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'plateau_pressure_obs' AS attribute, plateau_pressure_obs::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'peak_inspiratory_pressure_obs' AS attribute, peak_inspiratory_pressure_obs::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'peep_obs' AS attribute, peep_obs::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'minute_vent_obs' AS attribute, minute_vent_obs::DOUBLE AS value FROM c
UNION ALL
SELECT device_category, 'mean_airway_pressure_obs' AS attribute, mean_airway_pressure_obs::DOUBLE AS value FROM c
)
SELECT device_category, attribute, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max FROM u WHERE device_category IS NOT NULL GROUP BY device_category, attribute
