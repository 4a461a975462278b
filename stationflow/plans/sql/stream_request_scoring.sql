SELECT request_id, today AS received_date, status, departure_prediction, arrival_prediction
FROM predict_requests
JOIN request_horizons USING (request_id)
