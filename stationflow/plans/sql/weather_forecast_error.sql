WITH errors AS (
    SELECT (slot // 96)::INT AS days_ahead,
        unnest(['temperature_2m', 'precipitation', 'wind_speed_10m', 'relative_humidity_2m'])
            AS variable,
        unnest([f.temperature_2m - r.temperature_2m, f.precipitation - r.precipitation,
            f.wind_speed_10m - r.wind_speed_10m, f.relative_humidity_2m - r.relative_humidity_2m])
            AS error
    FROM forecast_grid f
    JOIN weather_readings r ON r.time = f.time_15min
    WHERE NOT fallback_used
)
SELECT days_ahead, variable, count(error) AS n_values, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM errors
WHERE error IS NOT NULL
GROUP BY ALL
