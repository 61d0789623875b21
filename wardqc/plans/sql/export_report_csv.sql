-- Data rows in each written vitals report folder.
SELECT 'vitals_validation_results' AS folder, 6::BIGINT AS rows
UNION ALL SELECT 'vitals_missingness', (SELECT count(*) FROM information_schema.columns WHERE table_name = 'vitals')
UNION ALL SELECT 'vitals_mappings', (SELECT count(*) FROM (SELECT DISTINCT vital_name, vital_category FROM vitals
                                                          WHERE vital_name IS NOT NULL AND vital_category IS NOT NULL))
UNION ALL SELECT 'vitals_category_summary_stats', (SELECT count(DISTINCT vital_category) FROM vitals)
