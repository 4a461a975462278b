WITH balances AS (
    SELECT station_name, time_15min::DATE AS service_date,
        round(sum(a.prediction - d.prediction) OVER so_far, 9) AS predicted,
        sum(a.demand - d.demand) OVER so_far AS actual
    FROM (FROM score_features WHERE split = 'test' AND target = 'departure') d
    JOIN (FROM score_features WHERE split = 'test' AND target = 'arrival') a
        USING (station_name, time_15min)
    WINDOW so_far AS (PARTITION BY station_name, time_15min::DATE ORDER BY time_15min)
)
SELECT service_date, station_name, max(abs(predicted)) AS predicted_risk,
    max(abs(actual))::BIGINT AS actual_risk,
    if(-min(predicted) >= max(predicted), 'needs bikes', 'needs docks') AS predicted_direction,
    if(-min(actual) >= max(actual), 'needs bikes', 'needs docks') AS actual_direction,
    (row_number() OVER (PARTITION BY service_date ORDER BY predicted_risk DESC, station_name))::INT
        AS predicted_priority,
    (row_number() OVER (PARTITION BY service_date ORDER BY actual_risk DESC, station_name))::INT
        AS actual_priority
FROM balances
GROUP BY service_date, station_name
