SELECT target, n_rows, rmse, mae, r2, poisson_deviance, tier_ratio, zone_ratio,
    coalesce(zones.n, 0) AS n_zones,
    coalesce(round(tier_ratio, 9) > 1.5, false) AS tier_flag,
    coalesce(round(zone_ratio, 9) > 2, false) AS zone_flag
FROM regression_metrics
LEFT JOIN (
    SELECT target, max(rmse) / min(nullif(rmse, 0)) AS tier_ratio FROM tier_metrics GROUP BY target
) USING (target)
LEFT JOIN (
    SELECT target, max(rmse) / min(nullif(rmse, 0)) AS zone_ratio, count(*) AS n
    FROM zone_metrics GROUP BY target
) zones USING (target)
WHERE split = 'test'
