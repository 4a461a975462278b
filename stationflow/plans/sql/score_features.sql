SELECT * EXCLUDE (model_id)
FROM saved_model_scores
WHERE model_id IN (SELECT model_id FROM production_models)
