-- Per labs column as read: count; distinct, most frequent value (ties to the smallest) and its count for text; spread of timestamps.
SELECT 'hospitalization_id' AS column_name, count(hospitalization_id) AS count, count(DISTINCT hospitalization_id) AS "unique",
       (SELECT hospitalization_id FROM labs WHERE hospitalization_id IS NOT NULL GROUP BY hospitalization_id ORDER BY count(*) DESC, hospitalization_id ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE hospitalization_id IS NOT NULL GROUP BY hospitalization_id ORDER BY count(*) DESC, hospitalization_id ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_order_dttm' AS column_name, count(lab_order_dttm) AS count, NULL::BIGINT AS "unique", NULL::VARCHAR AS top,
       NULL::BIGINT AS freq,
       make_timestamp(floor(avg(epoch_us(lab_order_dttm)))::BIGINT) AS ts_mean, make_timestamp(min(epoch_us(lab_order_dttm))) AS ts_min,
       make_timestamp(floor(quantile_cont(epoch_us(lab_order_dttm), 0.25))::BIGINT) AS ts_q1,
       make_timestamp(floor(quantile_cont(epoch_us(lab_order_dttm), 0.5))::BIGINT) AS ts_median,
       make_timestamp(floor(quantile_cont(epoch_us(lab_order_dttm), 0.75))::BIGINT) AS ts_q3, make_timestamp(max(epoch_us(lab_order_dttm))) AS ts_max
FROM labs
UNION ALL
SELECT 'lab_collect_dttm' AS column_name, count(lab_collect_dttm) AS count, NULL::BIGINT AS "unique", NULL::VARCHAR AS top,
       NULL::BIGINT AS freq,
       make_timestamp(floor(avg(epoch_us(lab_collect_dttm)))::BIGINT) AS ts_mean, make_timestamp(min(epoch_us(lab_collect_dttm))) AS ts_min,
       make_timestamp(floor(quantile_cont(epoch_us(lab_collect_dttm), 0.25))::BIGINT) AS ts_q1,
       make_timestamp(floor(quantile_cont(epoch_us(lab_collect_dttm), 0.5))::BIGINT) AS ts_median,
       make_timestamp(floor(quantile_cont(epoch_us(lab_collect_dttm), 0.75))::BIGINT) AS ts_q3, make_timestamp(max(epoch_us(lab_collect_dttm))) AS ts_max
FROM labs
UNION ALL
SELECT 'lab_result_dttm' AS column_name, count(lab_result_dttm) AS count, NULL::BIGINT AS "unique", NULL::VARCHAR AS top,
       NULL::BIGINT AS freq,
       make_timestamp(floor(avg(epoch_us(lab_result_dttm)))::BIGINT) AS ts_mean, make_timestamp(min(epoch_us(lab_result_dttm))) AS ts_min,
       make_timestamp(floor(quantile_cont(epoch_us(lab_result_dttm), 0.25))::BIGINT) AS ts_q1,
       make_timestamp(floor(quantile_cont(epoch_us(lab_result_dttm), 0.5))::BIGINT) AS ts_median,
       make_timestamp(floor(quantile_cont(epoch_us(lab_result_dttm), 0.75))::BIGINT) AS ts_q3, make_timestamp(max(epoch_us(lab_result_dttm))) AS ts_max
FROM labs
UNION ALL
SELECT 'lab_order_name' AS column_name, count(lab_order_name) AS count, count(DISTINCT lab_order_name) AS "unique",
       (SELECT lab_order_name FROM labs WHERE lab_order_name IS NOT NULL GROUP BY lab_order_name ORDER BY count(*) DESC, lab_order_name ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_order_name IS NOT NULL GROUP BY lab_order_name ORDER BY count(*) DESC, lab_order_name ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_order_category' AS column_name, count(lab_order_category) AS count, count(DISTINCT lab_order_category) AS "unique",
       (SELECT lab_order_category FROM labs WHERE lab_order_category IS NOT NULL GROUP BY lab_order_category ORDER BY count(*) DESC, lab_order_category ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_order_category IS NOT NULL GROUP BY lab_order_category ORDER BY count(*) DESC, lab_order_category ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_name' AS column_name, count(lab_name) AS count, count(DISTINCT lab_name) AS "unique",
       (SELECT lab_name FROM labs WHERE lab_name IS NOT NULL GROUP BY lab_name ORDER BY count(*) DESC, lab_name ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_name IS NOT NULL GROUP BY lab_name ORDER BY count(*) DESC, lab_name ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_category' AS column_name, count(lab_category) AS count, count(DISTINCT lab_category) AS "unique",
       (SELECT lab_category FROM labs WHERE lab_category IS NOT NULL GROUP BY lab_category ORDER BY count(*) DESC, lab_category ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_category IS NOT NULL GROUP BY lab_category ORDER BY count(*) DESC, lab_category ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_value' AS column_name, count(lab_value) AS count, count(DISTINCT lab_value) AS "unique",
       (SELECT lab_value FROM labs WHERE lab_value IS NOT NULL GROUP BY lab_value ORDER BY count(*) DESC, lab_value ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_value IS NOT NULL GROUP BY lab_value ORDER BY count(*) DESC, lab_value ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'reference_unit' AS column_name, count(reference_unit) AS count, count(DISTINCT reference_unit) AS "unique",
       (SELECT reference_unit FROM labs WHERE reference_unit IS NOT NULL GROUP BY reference_unit ORDER BY count(*) DESC, reference_unit ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE reference_unit IS NOT NULL GROUP BY reference_unit ORDER BY count(*) DESC, reference_unit ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_type_name' AS column_name, count(lab_type_name) AS count, count(DISTINCT lab_type_name) AS "unique",
       (SELECT lab_type_name FROM labs WHERE lab_type_name IS NOT NULL GROUP BY lab_type_name ORDER BY count(*) DESC, lab_type_name ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_type_name IS NOT NULL GROUP BY lab_type_name ORDER BY count(*) DESC, lab_type_name ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_specimen_name' AS column_name, count(lab_specimen_name) AS count, count(DISTINCT lab_specimen_name) AS "unique",
       (SELECT lab_specimen_name FROM labs WHERE lab_specimen_name IS NOT NULL GROUP BY lab_specimen_name ORDER BY count(*) DESC, lab_specimen_name ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_specimen_name IS NOT NULL GROUP BY lab_specimen_name ORDER BY count(*) DESC, lab_specimen_name ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_specimen_category' AS column_name, count(lab_specimen_category) AS count, count(DISTINCT lab_specimen_category) AS "unique",
       (SELECT lab_specimen_category FROM labs WHERE lab_specimen_category IS NOT NULL GROUP BY lab_specimen_category ORDER BY count(*) DESC, lab_specimen_category ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_specimen_category IS NOT NULL GROUP BY lab_specimen_category ORDER BY count(*) DESC, lab_specimen_category ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
UNION ALL
SELECT 'lab_loinc_code' AS column_name, count(lab_loinc_code) AS count, count(DISTINCT lab_loinc_code) AS "unique",
       (SELECT lab_loinc_code FROM labs WHERE lab_loinc_code IS NOT NULL GROUP BY lab_loinc_code ORDER BY count(*) DESC, lab_loinc_code ASC LIMIT 1) AS top,
       (SELECT count(*) FROM labs WHERE lab_loinc_code IS NOT NULL GROUP BY lab_loinc_code ORDER BY count(*) DESC, lab_loinc_code ASC LIMIT 1) AS freq,
       NULL::TIMESTAMP AS ts_mean, NULL::TIMESTAMP AS ts_min, NULL::TIMESTAMP AS ts_q1, NULL::TIMESTAMP AS ts_median,
       NULL::TIMESTAMP AS ts_q3, NULL::TIMESTAMP AS ts_max
FROM labs
