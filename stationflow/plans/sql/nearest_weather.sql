WITH nearest AS (
    SELECT request_id, local_time,
        if(earlier.time IS NULL OR later.time - local_time < local_time - earlier.time,
            later.time, earlier.time) AS weather_time
    FROM validate_requests
    ASOF LEFT JOIN weather_readings earlier ON local_time >= earlier.time
    ASOF LEFT JOIN weather_readings later ON local_time < later.time
    WHERE local_time IS NOT NULL
)
SELECT * EXCLUDE (time) FROM nearest LEFT JOIN weather_readings ON time = weather_time
