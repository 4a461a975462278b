-- Production predictions from the serving baselines: for requests, scenarios, weekdays and the week.
WITH days AS (
    SELECT 'scenario' AS purpose, scenario_id AS id, * EXCLUDE (scenario_id, station_name, reject_reason)
    FROM validate_scenarios WHERE reject_reason IS NULL
    UNION ALL
    SELECT 'weekday', range, range, 6, 18, 0, 10, 60, 1 FROM range(7)
), asked AS (
    SELECT * FROM days JOIN build_serving_baselines USING (dayofweek)
    UNION ALL BY NAME
    SELECT 'request' AS purpose, request_id AS id, * FROM request_features WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT 'week' AS purpose, dayofweek AS id, *
    FROM newest_forecast JOIN build_serving_baselines USING (dayofweek, slot_of_day)
), inputs AS (
    SELECT * EXCLUDE (trees) FROM asked
    JOIN station_encoding USING (target, station_name)
    JOIN production_models USING (target)
)
SELECT purpose, id, target, station_name, slot_of_day, latitude, longitude,
    any_value(base_score) + coalesce(sum(leaf_value), 0) AS raw_score,
    if(any_value(log_link), exp(raw_score), greatest(0, raw_score)) AS prediction
FROM inputs x
LEFT JOIN tree_leaves leaf ON leaf.model_id = x.model_id
    AND latitude > low1 AND latitude <= high1
    AND longitude > low2 AND longitude <= high2
    AND dayofweek > low3 AND dayofweek <= high3
    AND month > low4 AND month <= high4
    AND slot_sin > low5 AND slot_sin <= high5
    AND slot_cos > low6 AND slot_cos <= high6
    AND hist_avg_demand > low7 AND hist_avg_demand <= high7
    AND baseline_prev_15min > low8 AND baseline_prev_15min <= high8
    AND baseline_prev_1h > low9 AND baseline_prev_1h <= high9
    AND baseline_yesterday_same_slot > low10 AND baseline_yesterday_same_slot <= high10
    AND coalesce(temperature_2m > low11 AND temperature_2m <= high11, gaps11)
    AND coalesce(precipitation > low12 AND precipitation <= high12, gaps12)
    AND coalesce(wind_speed_10m > low13 AND wind_speed_10m <= high13, gaps13)
    AND coalesce(relative_humidity_2m > low14 AND relative_humidity_2m <= high14, gaps14)
    AND coalesce(weather_code > low15 AND weather_code <= high15, gaps15)
    AND station_freq > low16 AND station_freq <= high16
    AND station_target_enc > low17 AND station_target_enc <= high17
GROUP BY ALL
