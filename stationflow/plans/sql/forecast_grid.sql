-- Each response on its 672 quarter hours, before any gap is filled.
WITH slots AS (
    SELECT forecast_id, timezone('America/Toronto', fetched_at)::DATE AS first_date,
        forecast_id NOT IN (SELECT forecast_id FROM usable_forecasts) AS fallback_used,
        unnest(range(672)) AS slot
    FROM weather_forecasts
), firsts AS (
    SELECT * EXCLUDE (position) RENAME (forecast_time AS time_15min) FROM forecast_scan
    QUALIFY row_number() OVER (PARTITION BY forecast_id, forecast_time ORDER BY position) = 1
)
SELECT * FROM (SELECT *, first_date + to_minutes(15 * slot) AS time_15min FROM slots)
LEFT JOIN firsts USING (forecast_id, time_15min)
