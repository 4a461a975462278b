SELECT time_15min, f.* EXCLUDE (time_15min, fallback_used)
FROM impute_forecast f
JOIN weather_forecasts USING (forecast_id)
WHERE NOT fallback_used
QUALIFY row_number() OVER (PARTITION BY time_15min ORDER BY fetched_at DESC, forecast_id DESC) = 1
