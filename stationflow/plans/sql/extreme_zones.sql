WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY round(rmse, 9) DESC, geo_zone) AS place,
        greatest(count(*) OVER (PARTITION BY target) - 8, 0) AS passed_over
    FROM zone_metrics
)
SELECT target, 'worst' AS side, place::INT AS position, geo_zone, n_rows, rmse, mae, bias
FROM ordered WHERE place <= 8
UNION ALL
SELECT target, 'best', (place - passed_over)::INT, geo_zone, n_rows, rmse, mae, bias
FROM ordered WHERE place > passed_over
