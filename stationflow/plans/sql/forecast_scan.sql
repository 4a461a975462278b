WITH entries AS (
    SELECT forecast_id, (generate_subscripts(time, 1) - 1)::INT AS position,
        (unnest(time) || ':00')::TIMESTAMP AS forecast_time,
        try_cast(unnest(COLUMNS(* EXCLUDE (forecast_id, time))) AS DOUBLE)
    FROM usable_forecasts
)
SELECT forecast_id, position, forecast_time,
    if(isfinite(COLUMNS('^(temp|precip|wind|relative|weather)')),
        COLUMNS('^(temp|precip|wind|relative|weather)'), NULL)
FROM entries
