SELECT target, station_name, dayofweek, slot_of_day, demand_sum, n_rows AS n_slots,
    demand_sum / n_rows AS hist_avg_demand
FROM profile_stats
WHERE level = 'station_weekday_slot' AND demand_sum > 0
