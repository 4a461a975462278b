SELECT range::INT AS dayofweek, count(direction) AS n_stations,
    count(*) FILTER (direction = 'needs bikes') AS n_needs_bikes,
    count(*) FILTER (direction = 'needs docks') AS n_needs_docks
FROM range(7)
LEFT JOIN (FROM day_plans WHERE purpose = 'weekday') ON id = range
GROUP BY range
