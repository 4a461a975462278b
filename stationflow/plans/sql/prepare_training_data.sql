SELECT target, split, count(*) AS n_rows, count(DISTINCT station_name) AS n_stations,
    count(DISTINCT station_name) FILTER (seen IS NOT TRUE) AS n_unseen_stations,
    avg(demand) AS mean_demand, 17 AS n_features,
    count(DISTINCT station_name) FILTER (demand_tier = 'low') AS n_low,
    count(DISTINCT station_name) FILTER (demand_tier = 'medium') AS n_medium,
    count(DISTINCT station_name) FILTER (demand_tier = 'high') AS n_high
FROM complete_grid
LEFT JOIN demand_tiers USING (target, station_name)
GROUP BY target, split
