SELECT model_id, target, model_name, version, alias, candidate,
    coalesce(v.n_rows, 0) AS n_val, v.rmse AS val_rmse, v.mae AS val_mae, v.r2 AS val_r2,
    v.poisson_deviance AS val_poisson_deviance,
    coalesce(t.n_rows, 0) AS n_test, t.rmse AS test_rmse, t.mae AS test_mae, t.r2 AS test_r2,
    t.poisson_deviance AS test_poisson_deviance
FROM register_model
JOIN saved_models USING (model_id, target)
LEFT JOIN (FROM saved_model_metrics WHERE split = 'val') v USING (model_id)
LEFT JOIN (FROM saved_model_metrics WHERE split = 'test') t USING (model_id)
