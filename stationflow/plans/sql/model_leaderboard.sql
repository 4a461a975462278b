WITH ranked AS (
    SELECT target, model_id, candidate, rmse, mae, r2, poisson_deviance,
        row_number() OVER (PARTITION BY target ORDER BY round(rmse, 9), model_id) AS place
    FROM saved_model_metrics JOIN saved_models USING (model_id) WHERE split = 'val'
    UNION ALL
    SELECT target, NULL, 'naive', rmse, mae, r2, poisson_deviance, NULL FROM naive_forecast
)
SELECT target, v.model_id, candidate, v.rmse AS val_rmse, v.mae AS val_mae, v.r2 AS val_r2,
    v.poisson_deviance AS val_poisson_deviance, place::INT AS model_rank,
    coalesce(place = 1, false) AS selected, t.rmse AS test_rmse, t.r2 AS test_r2
FROM ranked v
LEFT JOIN (FROM saved_model_metrics WHERE split = 'test') t
    ON t.model_id = if(place = 1, v.model_id, NULL)
