WITH filled AS (
    SELECT scenario_id, coalesce(dayofweek, 1) AS dayofweek, coalesce(month, 6) AS month,
        if(weather IS NULL, 18, coalesce(weather.temperature_2m, 15)) AS temperature_2m,
        coalesce(weather.precipitation, 0) AS precipitation,
        if(weather IS NULL, 10, coalesce(weather.wind_speed_10m, 5)) AS wind_speed_10m,
        coalesce(weather.relative_humidity_2m, 60) AS relative_humidity_2m,
        if(weather IS NULL, 1, coalesce(weather.weather_code, 0)) AS weather_code,
        station_name
    FROM rebalancing_requests
)
SELECT *, CASE
    WHEN dayofweek NOT BETWEEN 0 AND 6 THEN 'bad_dayofweek'
    WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
    WHEN precipitation < 0 OR wind_speed_10m < 0 OR NOT (isfinite(temperature_2m)
        AND isfinite(precipitation) AND isfinite(wind_speed_10m) AND isfinite(relative_humidity_2m)
        AND isfinite(weather_code)) THEN 'bad_weather'
END AS reject_reason
FROM filled
