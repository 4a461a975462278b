-- Running balances for each scenario and weekday, and for Tuesdays by historical averages.
WITH predictions AS (
    SELECT purpose, id, target, station_name, slot_of_day, latitude, longitude, prediction
    FROM served_scores WHERE purpose IN ('scenario', 'weekday')
    UNION ALL
    SELECT 'history', dayofweek, target, station_name, slot_of_day, latitude, longitude, hist_avg_demand
    FROM build_serving_baselines WHERE dayofweek = 1
)
SELECT purpose, id, station_name, slot_of_day, d.latitude, d.longitude,
    d.prediction AS dep_pred, a.prediction AS arr_pred, round(arr_pred - dep_pred, 9) AS net_flow,
    round(sum(arr_pred - dep_pred)
        OVER (PARTITION BY purpose, id, station_name ORDER BY slot_of_day), 9) AS cumulative
FROM (FROM predictions WHERE target = 'departure') d
JOIN (FROM predictions WHERE target = 'arrival') a USING (purpose, id, station_name, slot_of_day)
