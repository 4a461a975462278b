SELECT * EXCLUDE (demand) FROM panel_baselines WHERE split <> 'train'
