SELECT station_name, time_15min, strftime(time_15min, '%H:%M') AS time_label, forecast_id,
    round_even(departure, 3) AS departure, round_even(arrival, 3) AS arrival
FROM (SELECT station_name, unnest(range(7)) AS dayofweek FROM common_stations WHERE is_common)
JOIN newest_forecast USING (dayofweek)
LEFT JOIN (
    SELECT station_name, id AS dayofweek, slot_of_day,
        max(prediction) FILTER (target = 'departure') AS departure,
        max(prediction) FILTER (target = 'arrival') AS arrival
    FROM served_scores WHERE purpose = 'week' GROUP BY ALL
) USING (station_name, dayofweek, slot_of_day)
