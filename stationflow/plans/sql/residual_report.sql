SELECT target, split, count(*) AS n_rows, avg(residual) AS mean_residual,
    stddev_samp(residual) AS sd_residual, min(residual) AS min_residual,
    quantile_cont(residual, 0.05) AS p05, quantile_cont(residual, 0.5) AS p50,
    quantile_cont(residual, 0.95) AS p95, max(residual) AS max_residual
FROM (SELECT *, prediction - demand AS residual FROM score_features WHERE split <> 'train')
GROUP BY target, split
