SELECT model_id, target, 'demand-' || target AS model_name,
    (row_number() OVER (PARTITION BY target ORDER BY model_id))::INT AS version,
    if(model_id = max(model_id) OVER (PARTITION BY target), 'production', NULL) AS alias,
    len(trees)::INT AS n_trees
FROM saved_models
