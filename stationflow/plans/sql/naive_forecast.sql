SELECT target,
    count(*) AS n_rows, sqrt(avg(pow(prediction - demand, 2))) AS rmse,
    avg(abs(prediction - demand)) AS mae,
    CASE WHEN count(*) < 2 THEN NULL WHEN min(demand) = max(demand) THEN (rmse = 0)::DOUBLE
         ELSE 1 - avg(pow(prediction - demand, 2)) / var_pop(demand) END AS r2,
    avg(prediction - demand) AS bias,
    2 * avg(demand * ln(greatest(demand, 1) / (prediction + 1e-6)) - demand + prediction + 1e-6)
        AS poisson_deviance
FROM (SELECT *, hist_avg_demand AS prediction FROM panel_baselines WHERE split = 'val')
GROUP BY target
