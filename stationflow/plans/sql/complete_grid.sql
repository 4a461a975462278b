SELECT target, split, station_name, time_15min, coalesce(total, 0)::BIGINT AS demand,
    latitude, longitude, (isodow(time_15min) - 1)::INT AS dayofweek, month(time_15min)::INT AS month,
    (4 * hour(time_15min) + minute(time_15min) // 15)::INT AS slot_of_day
FROM station_dimension
JOIN panel_times USING (target, split)
LEFT JOIN (
    SELECT target, station_name, time_15min, sum(demand) AS total FROM ingest_demand GROUP BY ALL
) USING (target, station_name, time_15min)
