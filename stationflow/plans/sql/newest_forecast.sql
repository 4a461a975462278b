-- The filled week of the most recently fetched response.
SELECT *, (isodow(time_15min) - 1)::INT AS dayofweek, month(time_15min)::INT AS month,
    (4 * hour(time_15min) + minute(time_15min) // 15)::INT AS slot_of_day
FROM impute_forecast
WHERE forecast_id = (SELECT arg_max(forecast_id, (fetched_at, forecast_id)) FROM weather_forecasts)
