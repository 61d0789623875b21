-- Per pair of times within a row: rows whose later time precedes the earlier one.
SELECT 'adt' AS table_name, 'in_dttm' AS first_column, 'out_dttm' AS second_column, count(*) AS rows,
       count(*) FILTER (WHERE out_dttm < in_dttm) AS out_of_order_rows
FROM adt
UNION ALL
SELECT 'hospitalization' AS table_name, 'admission_dttm' AS first_column, 'discharge_dttm' AS second_column, count(*) AS rows,
       count(*) FILTER (WHERE discharge_dttm < admission_dttm) AS out_of_order_rows
FROM hospitalization
UNION ALL
SELECT 'labs' AS table_name, 'lab_order_dttm' AS first_column, 'lab_collect_dttm' AS second_column, count(*) AS rows,
       count(*) FILTER (WHERE lab_collect_dttm < lab_order_dttm) AS out_of_order_rows
FROM labs
UNION ALL
SELECT 'labs' AS table_name, 'lab_collect_dttm' AS first_column, 'lab_result_dttm' AS second_column, count(*) AS rows,
       count(*) FILTER (WHERE lab_result_dttm < lab_collect_dttm) AS out_of_order_rows
FROM labs
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'order_dttm' AS first_column, 'collect_dttm' AS second_column, count(*) AS rows,
       count(*) FILTER (WHERE collect_dttm < order_dttm) AS out_of_order_rows
FROM microbiology_culture
UNION ALL
SELECT 'microbiology_culture' AS table_name, 'collect_dttm' AS first_column, 'result_dttm' AS second_column, count(*) AS rows,
       count(*) FILTER (WHERE result_dttm < collect_dttm) AS out_of_order_rows
FROM microbiology_culture
