SELECT target, split, column_name, n_rows, n_rows - n_filled AS n_null, n_null / n_rows AS null_share
FROM (
    SELECT target, split, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (target, split)))
    FROM build_feature_tables GROUP BY target, split
) UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (target, split, n_rows))))
