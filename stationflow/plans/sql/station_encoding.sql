SELECT target, station_name, n_train, coalesce(n_train / n_network, 0) AS station_freq,
    coalesce((total + 20 * (network_total / n_network)) / (n_train + 20), 0) AS station_target_enc
FROM training_stations
