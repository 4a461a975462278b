SELECT startstationname AS start_station, endstationname AS end_station,
    timezone('America/Toronto', timezone('UTC', epoch_ms(starttimems))) AS start_time,
    timezone('America/Toronto', timezone('UTC', epoch_ms(endtimems))) AS end_time,
    endtimems - starttimems AS duration_ms,
    if(isfinite(startstationlatitude), startstationlatitude, NULL) AS start_latitude,
    if(isfinite(startstationlongitude), startstationlongitude, NULL) AS start_longitude,
    if(isfinite(endstationlatitude), endstationlatitude, NULL) AS end_latitude,
    if(isfinite(endstationlongitude), endstationlongitude, NULL) AS end_longitude
FROM judged_trips
WHERE reason IS NULL
