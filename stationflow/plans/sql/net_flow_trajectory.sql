SELECT * EXCLUDE (purpose, id) FROM day_trajectories WHERE purpose = 'weekday' AND id = 1
