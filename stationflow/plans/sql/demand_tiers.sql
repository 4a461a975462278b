WITH means AS (
    SELECT target, station_name, total / nullif(n_train, 0) AS mean FROM training_stations
), cuts AS (
    SELECT target, quantile_cont(mean, 1 / 3) AS q1, quantile_cont(mean, 2 / 3) AS q2,
        avg(mean) AS typical
    FROM means WHERE mean IS NOT NULL GROUP BY target
)
SELECT target, station_name, mean IS NOT NULL AS seen, coalesce(mean, typical) AS station_mean, q1, q2,
    CASE WHEN round(station_mean, 9) <= round(q1, 9) THEN 'low'
         WHEN round(station_mean, 9) <= round(q2, 9) THEN 'medium' ELSE 'high' END AS demand_tier
FROM means
JOIN cuts USING (target)
