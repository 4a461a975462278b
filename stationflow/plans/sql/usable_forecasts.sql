-- The six arrays of each usable response, with their entries as text.
WITH parsed AS (
    SELECT forecast_id, unnest(from_json(if(json_valid(body), body, NULL) -> '$.minutely_15', '{
        "time": ["VARCHAR"], "temperature_2m": ["VARCHAR"], "precipitation": ["VARCHAR"],
        "wind_speed_10m": ["VARCHAR"], "relative_humidity_2m": ["VARCHAR"],
        "weather_code": ["VARCHAR"]}'))
    FROM weather_forecasts
    WHERE http_status < 400
)
SELECT * FROM parsed
WHERE len(COLUMNS(* EXCLUDE (forecast_id))) = len(list_filter(time, lambda t:
    regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
    AND try_cast(t || ':00' AS TIMESTAMP) IS NOT NULL))
