SELECT station_name, latitude, longitude, risk_score, median(risk_score) OVER () AS cutoff,
    CASE WHEN risk_score <= cutoff THEN 'Low risk'
         WHEN direction = 'needs bikes' THEN 'Needs bikes' ELSE 'Needs docks' END AS category
FROM rebalancing_plan
