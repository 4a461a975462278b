WITH zones AS (
    SELECT target, split, station_name,
        (round(round_even(latitude / 0.02::DOUBLE, 0) * 0.02::DOUBLE, 3) + 0) || ','
        || (round(round_even(longitude / 0.02::DOUBLE, 0) * 0.02::DOUBLE, 3) + 0) AS geo_zone
    FROM station_dimension
    WHERE split = 'test'
)
SELECT target, geo_zone,
    count(*) AS n_rows, sqrt(avg(pow(prediction - demand, 2))) AS rmse,
    avg(abs(prediction - demand)) AS mae,
    CASE WHEN count(*) < 2 THEN NULL WHEN min(demand) = max(demand) THEN (rmse = 0)::DOUBLE
         ELSE 1 - avg(pow(prediction - demand, 2)) / var_pop(demand) END AS r2,
    avg(prediction - demand) AS bias,
    2 * avg(demand * ln(greatest(demand, 1) / (prediction + 1e-6)) - demand + prediction + 1e-6)
        AS poisson_deviance
FROM score_features
JOIN zones USING (target, split, station_name)
GROUP BY target, geo_zone
HAVING count(*) >= 5000
