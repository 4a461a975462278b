SELECT g.* EXCLUDE (slot_of_day),
    round(sin(2 * pi() * slot_of_day / 96), 9) + 0 AS slot_sin,
    round(cos(2 * pi() * slot_of_day / 96), 9) + 0 AS slot_cos,
    hist_avg_demand, baseline_prev_15min, baseline_prev_1h, baseline_yesterday_same_slot,
    temperature_2m, precipitation, wind_speed_10m, relative_humidity_2m, weather_code
FROM complete_grid g
JOIN panel_baselines USING (target, station_name, time_15min)
LEFT JOIN align_weather USING (target, time_15min)
