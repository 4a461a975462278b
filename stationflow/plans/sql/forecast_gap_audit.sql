SELECT forecast_id, first_date, fallback_used,
    if(fallback_used, 0, 672 - count(temperature_2m))::INT AS missing_temperature,
    if(fallback_used, 0, 672 - count(precipitation))::INT AS missing_precipitation,
    if(fallback_used, 0, 672 - count(wind_speed_10m))::INT AS missing_wind,
    if(fallback_used, 0, 672 - count(relative_humidity_2m))::INT AS missing_humidity,
    if(fallback_used, 0, 672 - count(weather_code))::INT AS missing_code,
    missing_temperature + missing_precipitation + missing_wind + missing_humidity + missing_code
        AS missing_total
FROM forecast_grid
GROUP BY forecast_id, first_date, fallback_used
