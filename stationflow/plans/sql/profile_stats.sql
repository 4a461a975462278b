SELECT target,
    CASE grouping(station_name, slot_of_day, dayofweek)
        WHEN 0 THEN 'station_weekday_slot' WHEN 1 THEN 'station_slot' WHEN 3 THEN 'station'
        ELSE 'overall' END AS level,
    station_name, dayofweek, slot_of_day, sum(demand)::BIGINT AS demand_sum, count(*) AS n_rows
FROM complete_grid
WHERE split = 'train'
GROUP BY target, ROLLUP (station_name, slot_of_day, dayofweek)
