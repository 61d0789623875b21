-- Respiratory rows with the tracheostomy flag parsed and NaN measures as NULL.
-- Times are returned as UTC wall-clock values.
SELECT * REPLACE (recorded_dttm AT TIME ZONE 'UTC' AS recorded_dttm) FROM (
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
)
