SELECT station_name, bool_or(target = 'departure') AS has_departure,
    bool_or(target = 'arrival') AS has_arrival, has_departure AND has_arrival AS is_common
FROM ingest_demand
WHERE split = 'train'
GROUP BY station_name
