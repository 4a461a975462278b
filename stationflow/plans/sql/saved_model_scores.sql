-- Production models on all rows of the matrix, and the other saved models on the later splits.
WITH inputs AS (
    SELECT m.*, model_id, base_score, log_link
    FROM model_matrix m
    JOIN saved_models USING (target)
    WHERE split <> 'train' OR model_id IN (SELECT model_id FROM production_models)
)
SELECT x.model_id, target, split, station_name, time_15min, demand,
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
