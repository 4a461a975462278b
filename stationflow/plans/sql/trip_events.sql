SELECT target,
    CASE WHEN year(event_time) = 2024 THEN 'train'
         WHEN strftime(event_time, '%Y-%m') = '2025-05' THEN 'val'
         WHEN strftime(event_time, '%Y-%m') = '2025-10' THEN 'test'
         ELSE 'other' END AS split,
    station_name, event_time, time_bucket(INTERVAL 15 MINUTE, event_time) AS time_15min,
    latitude, longitude
FROM (
    SELECT 'departure', start_station, start_time, start_latitude, start_longitude FROM valid_trips
    UNION ALL
    SELECT 'arrival', end_station, end_time, end_latitude, end_longitude FROM valid_trips
) events(target, station_name, event_time, latitude, longitude)
