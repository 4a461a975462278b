WITH readings AS (
    SELECT *, CASE WHEN year(time) = 2024 THEN 'train'
                   WHEN strftime(time, '%Y-%m') = '2025-05' THEN 'val'
                   WHEN strftime(time, '%Y-%m') = '2025-10' THEN 'test' END AS split
    FROM weather_readings
), quarters AS (
    SELECT split, unnest(generate_series(
        time_bucket(INTERVAL 15 MINUTE, min(time)), max(time), INTERVAL 15 MINUTE)) AS time_15min
    FROM readings
    WHERE split IS NOT NULL
    GROUP BY split
)
SELECT q.*, r.* EXCLUDE (time, split)
FROM quarters q
ASOF JOIN readings r ON q.split = r.split AND q.time_15min >= r.time
