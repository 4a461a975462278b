WITH served AS (
    SELECT station_name, time_bucket(INTERVAL 15 MINUTE, local_time) AS time_15min,
        unnest(['departure', 'arrival']) AS target,
        unnest([departure_prediction, arrival_prediction]) AS prediction
    FROM predict_requests
    JOIN validate_requests USING (request_id)
    WHERE year(local_time) IN (2024, 2025)
), errors AS (
    SELECT *, prediction - coalesce(demand, 0) AS error
    FROM served
    LEFT JOIN stream_demand_counts USING (target, station_name, time_15min)
    WHERE prediction IS NOT NULL
)
SELECT target, time_15min::DATE AS service_date, count(*) AS n_predictions,
    coalesce(sum(demand), 0)::BIGINT AS observed_total, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae, avg(error) AS bias
FROM errors
GROUP BY ALL
