-- Patient label mappings stacked: each pair fills its own two columns.
SELECT race_name AS race_name, race_category AS race_category, NULL::VARCHAR AS ethnicity_name, NULL::VARCHAR AS ethnicity_category, NULL::VARCHAR AS sex_name, NULL::VARCHAR AS sex_category, NULL::VARCHAR AS language_name, NULL::VARCHAR AS language_category, count(*) AS counts FROM patient WHERE race_name IS NOT NULL AND race_category IS NOT NULL GROUP BY race_name, race_category
UNION ALL
SELECT NULL::VARCHAR AS race_name, NULL::VARCHAR AS race_category, ethnicity_name AS ethnicity_name, ethnicity_category AS ethnicity_category, NULL::VARCHAR AS sex_name, NULL::VARCHAR AS sex_category, NULL::VARCHAR AS language_name, NULL::VARCHAR AS language_category, count(*) AS counts FROM patient WHERE ethnicity_name IS NOT NULL AND ethnicity_category IS NOT NULL GROUP BY ethnicity_name, ethnicity_category
UNION ALL
SELECT NULL::VARCHAR AS race_name, NULL::VARCHAR AS race_category, NULL::VARCHAR AS ethnicity_name, NULL::VARCHAR AS ethnicity_category, sex_name AS sex_name, sex_category AS sex_category, NULL::VARCHAR AS language_name, NULL::VARCHAR AS language_category, count(*) AS counts FROM patient WHERE sex_name IS NOT NULL AND sex_category IS NOT NULL GROUP BY sex_name, sex_category
UNION ALL
SELECT NULL::VARCHAR AS race_name, NULL::VARCHAR AS race_category, NULL::VARCHAR AS ethnicity_name, NULL::VARCHAR AS ethnicity_category, NULL::VARCHAR AS sex_name, NULL::VARCHAR AS sex_category, language_name AS language_name, language_category AS language_category, count(*) AS counts FROM patient WHERE language_name IS NOT NULL AND language_category IS NOT NULL GROUP BY language_name, language_category
