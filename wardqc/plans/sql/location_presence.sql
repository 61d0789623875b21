-- The five standard location categories: present when some row has exactly that value, and how many rows.
SELECT e.location_category, count(a.location_category) > 0 AS present, count(a.location_category) AS rows
FROM (VALUES ('ER'), ('OR'), ('ICU'), ('Ward'), ('Other')) e(location_category)
LEFT JOIN adt a ON a.location_category = e.location_category
GROUP BY e.location_category
