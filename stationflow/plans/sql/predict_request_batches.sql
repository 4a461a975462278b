WITH calls AS (
    SELECT call_id, count(*) AS n_requests,
        min(request_id) FILTER (status NOT IN ('ok', 'no_baseline')) AS invalid,
        min(request_id) FILTER (status = 'no_baseline') AS missed,
        count(departure_prediction) + count(arrival_prediction) AS n_made,
        coalesce(sum(departure_prediction), 0) + coalesce(sum(arrival_prediction), 0) AS total
    FROM predict_requests
    JOIN prediction_requests USING (request_id)
    GROUP BY call_id
)
SELECT call_id, n_requests,
    CASE WHEN n_requests > 192 THEN 'too_large' WHEN invalid IS NOT NULL THEN 'invalid'
         WHEN missed IS NOT NULL THEN 'no_baseline' ELSE 'ok' END AS status,
    CASE status WHEN 'invalid' THEN invalid WHEN 'no_baseline' THEN missed END AS first_bad_request_id,
    if(status = 'ok', n_made, 0) AS n_predictions,
    if(n_predictions > 0, total, NULL) AS total_prediction
FROM calls
