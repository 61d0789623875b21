-- Rows per non-null device category.
SELECT device_category, count(*) AS count FROM respiratory_support
WHERE device_category IS NOT NULL GROUP BY device_category
