SELECT target, split, 15 AS n_features, n_drifted, n_drifted / 15 AS share_drifted,
    t.drift AS target_drift, p.drift AS prediction_drift, concept_alert, current_r2, current_rmse
FROM concept_drift
JOIN target_drift t USING (target, split)
JOIN prediction_drift p USING (target, split)
JOIN (
    SELECT target, split, count(*) FILTER (drift)::INT AS n_drifted FROM feature_drift GROUP BY ALL
) USING (target, split)
