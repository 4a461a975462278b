SELECT target, split, station_name, time_15min, latitude, longitude, count(*) AS demand
FROM trip_events
WHERE split <> 'other' AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
