SELECT target, split, r2 AS current_r2, rmse AS current_rmse,
    max(r2) FILTER (split = 'val') OVER (PARTITION BY target) AS reference_r2,
    reference_r2 - r2 AS r2_drop, 0.55::DOUBLE AS alert_threshold,
    coalesce(r2 < 0.55, false) AS concept_alert
FROM regression_metrics
WHERE split <> 'train'
