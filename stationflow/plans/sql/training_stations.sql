-- Every station of a target with its training rows and demand, and those of the whole network.
SELECT target, station_name, count(*) FILTER (split = 'train') AS n_train,
    coalesce(sum(demand) FILTER (split = 'train'), 0) AS total,
    nullif(sum(n_train) OVER (PARTITION BY target), 0) AS n_network,
    sum(total) OVER (PARTITION BY target) AS network_total
FROM complete_grid
GROUP BY target, station_name
