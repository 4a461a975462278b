SELECT request_id, timezone('America/Toronto', received_at)::DATE AS today,
    today + 6 AS week_end, today + 365 AS custom_end, local_time::DATE AS wanted_date,
    CASE WHEN wanted_date IS NULL THEN NULL WHEN wanted_date < today THEN 'past'
         WHEN wanted_date <= week_end THEN 'week' WHEN wanted_date <= custom_end THEN 'custom'
         ELSE 'beyond' END AS horizon
FROM prediction_requests
JOIN validate_requests USING (request_id)
