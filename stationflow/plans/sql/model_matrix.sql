SELECT f.* EXCLUDE (demand), station_freq, station_target_enc, demand, demand_tier
FROM build_feature_tables f
JOIN station_encoding USING (target, station_name)
LEFT JOIN demand_tiers USING (target, station_name)
