-- Every distinct vitals row once, with the first reason for which no analysis can use it.
SELECT DISTINCT *,
       CASE WHEN hospitalization_id NOT IN (SELECT hospitalization_id FROM hospitalization) THEN 'unknown_stay'
            WHEN vital_category IS NULL THEN 'no_category'
            WHEN vital_value IS NULL OR isnan(vital_value) THEN 'no_value' END AS reason
FROM vitals
