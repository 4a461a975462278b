WITH filled AS (
    SELECT request_id, station_name,
        CASE WHEN regexp_full_match(request_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d'
                || '(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?') AND request_time NOT LIKE '0000%'
            THEN try_cast(request_time[:16] || if(request_time[17] = ':', request_time[17:19], ':00')
                AS TIMESTAMP) END AS local_time,
        coalesce(target, 'both') AS target,
        coalesce(weather.temperature_2m, 15) AS temperature_2m,
        coalesce(weather.precipitation, 0) AS precipitation,
        coalesce(weather.wind_speed_10m, 5) AS wind_speed_10m,
        coalesce(weather.relative_humidity_2m, 60) AS relative_humidity_2m,
        coalesce(weather.weather_code, 0) AS weather_code
    FROM prediction_requests
)
SELECT *, CASE
    WHEN station_name IS NULL THEN 'no_station'
    WHEN local_time IS NULL THEN 'bad_time'
    WHEN target NOT IN ('departure', 'arrival', 'both') THEN 'bad_target'
    WHEN precipitation < 0 OR wind_speed_10m < 0 OR NOT (isfinite(temperature_2m)
        AND isfinite(precipitation) AND isfinite(wind_speed_10m) AND isfinite(relative_humidity_2m)
        AND isfinite(weather_code)) THEN 'bad_weather'
END AS reject_reason
FROM filled
