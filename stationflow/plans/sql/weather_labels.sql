SELECT forecast_id, position, forecast_time, code,
    code || ' - ' || coalesce(description, 'Unknown weather condition') AS label
FROM (SELECT *, try_cast(round_even(weather_code, 0) AS BIGINT) AS code FROM forecast_scan)
LEFT JOIN weather_codes known ON known.weather_code = code
