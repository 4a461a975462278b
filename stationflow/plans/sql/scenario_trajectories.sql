SELECT scenario_id, coalesce(t.slot_of_day, -1) AS slot_of_day,
    if(t.slot_of_day IS NULL, 'unknown_station', 'ok') AS status, s.station_name,
    printf('%02d:%02d', t.slot_of_day // 4, t.slot_of_day % 4 * 15) AS time_label,
    dep_pred, arr_pred, net_flow, cumulative
FROM validate_scenarios s
LEFT JOIN (FROM day_trajectories WHERE purpose = 'scenario') t
    ON t.id = scenario_id AND t.station_name = s.station_name
WHERE reject_reason IS NULL AND s.station_name IS NOT NULL
