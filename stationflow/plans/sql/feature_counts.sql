-- How often each value of each feature and of demand occurs, nulls included.
SELECT target, split, variable, value, count(*) AS n
FROM (
    SELECT target, split,
        COLUMNS(* EXCLUDE (target, split, station_name, time_15min, demand_tier))::DOUBLE
    FROM model_matrix
) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (target, split))))
GROUP BY ALL
