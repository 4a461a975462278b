SELECT * EXCLUDE (ref_mean, cur_mean) RENAME (variable AS feature)
FROM drift_tests
WHERE variable NOT IN ('demand', 'prediction')
