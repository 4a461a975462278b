-- Every node of every saved tree, with its feature as a position in the list of the 17 features.
SELECT model_id, tree, node_no, node.* EXCLUDE (feature), nullif(list_position([
    'latitude', 'longitude', 'dayofweek', 'month', 'slot_sin', 'slot_cos', 'hist_avg_demand',
    'baseline_prev_15min', 'baseline_prev_1h', 'baseline_yesterday_same_slot', 'temperature_2m',
    'precipitation', 'wind_speed_10m', 'relative_humidity_2m', 'weather_code', 'station_freq',
    'station_target_enc'], node.feature), 0) AS feature
FROM (
    SELECT model_id, tree, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes) AS node
    FROM (
        SELECT model_id, generate_subscripts(trees, 1) AS tree, unnest(trees).nodes AS nodes
        FROM saved_models
    )
)
