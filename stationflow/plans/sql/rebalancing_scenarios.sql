SELECT id AS scenario_id, * EXCLUDE (purpose, id) FROM day_plans WHERE purpose = 'scenario'
