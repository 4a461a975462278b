SELECT * EXCLUDE (purpose, id) FROM day_plans WHERE purpose = 'history'
