WITH deliveries AS (
    SELECT target, station_name, latitude, longitude, max(delivered_on) AS last_delivered_on,
        time_bucket(INTERVAL 15 MINUTE,
            timezone('America/Toronto', timezone('UTC', epoch_ms(millis)))) AS time_15min
    FROM (
        SELECT 'departure', startstationname, starttimems, startstationlatitude,
            startstationlongitude, delivered_on
        FROM judged_trips WHERE reason IS NULL
        UNION ALL
        SELECT 'arrival', endstationname, endtimems, endstationlatitude, endstationlongitude,
            delivered_on
        FROM judged_trips WHERE reason IS NULL
    ) events(target, station_name, millis, latitude, longitude, delivered_on)
    GROUP BY ALL
)
SELECT * FROM ingest_demand
JOIN deliveries USING (target, station_name, time_15min, latitude, longitude)
