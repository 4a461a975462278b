SELECT request_id, coalesce(reject_reason, miss, 'ok') AS status,
    if(miss IS NULL, departure, NULL) AS departure_prediction,
    if(miss IS NULL, arrival, NULL) AS arrival_prediction
FROM validate_requests
LEFT JOIN (
    SELECT DISTINCT request_id, status AS miss FROM request_features WHERE status <> 'ok'
) USING (request_id)
LEFT JOIN (
    SELECT id AS request_id, max(prediction) FILTER (target = 'departure') AS departure,
        max(prediction) FILTER (target = 'arrival') AS arrival
    FROM served_scores WHERE purpose = 'request' GROUP BY id
) USING (request_id)
