-- Rows and repeated whole rows over all arrived vitals rows.
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vitals)) AS duplicate_rows FROM vitals
