-- One effective range per (rule_set, category): largest lower, smallest upper, NaN as NULL.
SELECT rule_set, category,
       max(CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END) AS lower_limit,
       min(CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END) AS upper_limit,
       count(*) AS rules
FROM outlier_thresholds
GROUP BY rule_set, category
