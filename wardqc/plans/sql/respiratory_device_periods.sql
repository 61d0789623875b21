-- Longest runs of successive charted times of a stay with the same device.
WITH charted AS (
  SELECT hospitalization_id, recorded_dttm AS t, min(lower(device_category)) AS device
  FROM respiratory_support WHERE device_category IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, lag(device) OVER stay IS DISTINCT FROM device AS begins FROM charted WINDOW stay AS (PARTITION BY hospitalization_id ORDER BY t)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY hospitalization_id ORDER BY t) AS period FROM marked
), periods AS (
  SELECT hospitalization_id, device, period, min(t) AS start_dttm, max(t) AS last, count(*) AS charted_times FROM numbered GROUP BY ALL
), ended AS (
  SELECT *, coalesce(lead(start_dttm) OVER (PARTITION BY hospitalization_id ORDER BY period), last) AS end_dttm FROM periods
)
SELECT hospitalization_id, device, start_dttm, end_dttm, (epoch_us(end_dttm) - epoch_us(start_dttm)) / 3.6e9 AS hours, charted_times FROM ended
