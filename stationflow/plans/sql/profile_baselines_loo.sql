SELECT * EXCLUDE (split) FROM panel_baselines WHERE split = 'train'
