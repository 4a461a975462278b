WITH neighbours AS (
    SELECT forecast_id, time_15min, fallback_used, slot, name, value,
        last_value(value IGNORE NULLS) OVER backward AS v0,
        max(slot) FILTER (value IS NOT NULL) OVER backward AS s0,
        last_value(value IGNORE NULLS) OVER forward AS v1,
        min(slot) FILTER (value IS NOT NULL) OVER forward AS s1
    FROM forecast_grid UNPIVOT INCLUDE NULLS (value FOR name IN (
        temperature_2m, precipitation, wind_speed_10m, relative_humidity_2m, weather_code))
    WINDOW backward AS (PARTITION BY forecast_id, name ORDER BY slot),
        forward AS (PARTITION BY forecast_id, name ORDER BY slot DESC)
), lines AS (
    SELECT *, round(coalesce(value, v0 + (v1 - v0) * (slot - s0) / (s1 - s0), v0, v1), 9) AS line
    FROM neighbours
)
SELECT forecast_id, time_15min,
    if(fallback_used, 20, max(line) FILTER (name = 'temperature_2m')) AS temperature_2m,
    coalesce(max(value) FILTER (name = 'precipitation'), 0) AS precipitation,
    if(fallback_used, 10, max(line) FILTER (name = 'wind_speed_10m')) AS wind_speed_10m,
    if(fallback_used, 60, max(line) FILTER (name = 'relative_humidity_2m')) AS relative_humidity_2m,
    round_even(max(coalesce(v0, v1, 0)) FILTER (name = 'weather_code'), 0) AS weather_code,
    fallback_used
FROM lines
GROUP BY forecast_id, time_15min, fallback_used
