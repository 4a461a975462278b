SELECT * EXCLUDE (purpose, id) FROM day_plans WHERE purpose = 'weekday' AND id = 1
