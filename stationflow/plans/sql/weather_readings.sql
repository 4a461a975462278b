-- One reading per time: that of the first response, at its first position.
SELECT time, if(isfinite(COLUMNS(* EXCLUDE (time))), COLUMNS(* EXCLUDE (time)), NULL)
FROM (
    SELECT hourly.time[i] AS time, hourly.temperature_2m[i] AS temperature_2m,
        hourly.precipitation[i] AS precipitation, hourly.wind_speed_10m[i] AS wind_speed_10m,
        hourly.relative_humidity_2m[i] AS relative_humidity_2m, hourly.weather_code[i] AS weather_code
    FROM (SELECT *, generate_subscripts(hourly.time, 1) AS i FROM weather_archive)
    WHERE hourly.time[i] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hourly.time[i] ORDER BY response_id, i) = 1
)
