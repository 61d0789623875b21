-- 20-bin histograms of 16 masked respiratory measures for IMV rows, empty bins included.
WITH m AS (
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
), f AS (
  SELECT category, x FROM (SELECT 'lpm_set' AS category, lpm_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'fio2_set' AS category, fio2_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'tidal_volume_set' AS category, tidal_volume_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'resp_rate_set' AS category, resp_rate_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'pressure_control_set' AS category, pressure_control_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'pressure_support_set' AS category, pressure_support_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'flow_rate_set' AS category, flow_rate_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'peak_inspiratory_pressure_set' AS category, peak_inspiratory_pressure_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'inspiratory_time_set' AS category, inspiratory_time_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'peep_set' AS category, peep_set AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'tidal_volume_obs' AS category, tidal_volume_obs AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'resp_rate_obs' AS category, resp_rate_obs AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'plateau_pressure_obs' AS category, plateau_pressure_obs AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'peak_inspiratory_pressure_obs' AS category, peak_inspiratory_pressure_obs AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'peep_obs' AS category, peep_obs AS x FROM m WHERE device_category = 'IMV'
    UNION ALL
    SELECT 'minute_vent_obs' AS category, minute_vent_obs AS x FROM m WHERE device_category = 'IMV') v WHERE category IS NOT NULL AND x IS NOT NULL AND isfinite(x)
), s AS (
  SELECT category,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM f GROUP BY category
), s2 AS (
  SELECT category, lo, (hi - lo) / 20.0 AS step FROM s
), b AS (
  SELECT f.category, f.x, s2.lo, s2.step, least(floor((f.x - s2.lo) / s2.step), 19)::INTEGER AS i0
  FROM f JOIN s2 USING (category)
), c AS (
  SELECT category,
         CASE WHEN x < lo + i0 * step THEN i0 - 1
              WHEN x >= lo + (i0 + 1) * step AND i0 < 19 THEN i0 + 1
              ELSE i0 END AS bin
  FROM b
), n AS (
  SELECT category, bin, count(*) AS n FROM c GROUP BY category, bin
)
SELECT s2.category, g.bin::INTEGER AS bin, s2.lo + g.bin * s2.step AS bin_lower,
       s2.lo + (g.bin + 1) * s2.step AS bin_upper, coalesce(n.n, 0) AS n
FROM s2 CROSS JOIN (SELECT range AS bin FROM range(20)) g
LEFT JOIN n ON n.category = s2.category AND n.bin = g.bin
