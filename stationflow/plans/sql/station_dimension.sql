SELECT target, split, station_name,
    first(d.latitude ORDER BY time_15min, d.latitude, d.longitude) AS latitude,
    first(d.longitude ORDER BY time_15min, d.latitude, d.longitude) AS longitude,
    count(DISTINCT (d.latitude, d.longitude)) AS n_places,
    min(time_15min) AS first_time, max(time_15min) AS last_time,
    sum(demand)::BIGINT AS total_demand
FROM ingest_demand d
GROUP BY target, split, station_name
