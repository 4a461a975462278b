-- How often each value of the raw features, demand and prediction occurs, nulls included.
SELECT * FROM feature_counts WHERE variable NOT LIKE 'station%'
UNION ALL
SELECT target, split, 'prediction', prediction, count(*) FROM score_features GROUP BY ALL
