-- Doses per minute in one unit; the weight is the stay's latest plausible one at or before the dose.
WITH r AS (
  SELECT max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lo,
         min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS hi
  FROM outlier_thresholds WHERE rule_set = 'vitals' AND category = 'weight_kg'
), w AS (
  SELECT hospitalization_id, recorded_dttm, max(vital_value) AS weight_kg FROM vitals, r
  WHERE vital_category = 'weight_kg' AND NOT isnan(vital_value) AND vital_value > 0
    AND (lo IS NULL OR vital_value >= lo) AND (hi IS NULL OR vital_value <= hi)
  GROUP BY ALL
), m AS (
  SELECT *, regexp_replace(lower(med_dose_unit), '\s', '', 'g') AS u FROM medication_admin_continuous
), p AS (
  SELECT m.*, weight_kg, CASE WHEN regexp_full_match(u, '(mcg|mg)(/kg)?/(min|hr)') THEN 'mcg/min'
                             WHEN regexp_full_match(u, 'units(/kg)?/(min|hr)') THEN 'units/min' END AS standard_unit
  FROM m ASOF LEFT JOIN w ON m.hospitalization_id = w.hospitalization_id AND m.admin_dttm >= w.recorded_dttm
)
SELECT hospitalization_id, med_order_id, admin_dttm, med_category, med_dose, med_dose_unit, weight_kg,
       CASE WHEN standard_unit IS NOT NULL AND NOT isnan(med_dose) THEN
         med_dose * CASE WHEN u LIKE 'mg%' THEN 1000 ELSE 1 END * CASE WHEN contains(u, '/kg') THEN weight_kg ELSE 1 END
         / CASE WHEN u LIKE '%/hr' THEN 60 ELSE 1 END END AS standard_dose,
       standard_unit
FROM p
