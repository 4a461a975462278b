SELECT target, station_name, time_15min, count(*) AS demand
FROM trip_events
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
