WITH wanted AS (
    SELECT * REPLACE (unnest(if(target = 'both', ['departure', 'arrival'], [target])) AS target),
        (isodow(local_time) - 1)::INT AS dayofweek, month(local_time)::INT AS month,
        (4 * hour(local_time) + minute(local_time) // 15)::INT AS slot_of_day
    FROM validate_requests
    WHERE reject_reason IS NULL
)
SELECT request_id, target, if(latitude IS NULL, 'no_baseline', 'ok') AS status, station_name,
    slot_of_day, latitude, longitude, dayofweek, month, slot_sin, slot_cos,
    hist_avg_demand, baseline_prev_15min, baseline_prev_1h, baseline_yesterday_same_slot,
    temperature_2m, precipitation, wind_speed_10m, relative_humidity_2m, weather_code
FROM wanted
LEFT JOIN build_serving_baselines USING (target, station_name, dayofweek, slot_of_day)
