WITH ranged AS (
    SELECT *, min(value) OVER shared AS range_min, max(value) OVER shared AS range_max
    FROM value_counts
    WINDOW shared AS (PARTITION BY target, variable)
)
SELECT target, split, variable,
    CASE WHEN value IS NULL THEN -1 WHEN range_min = range_max THEN 0
         ELSE least(floor(round(20 * (value - range_min) / (range_max - range_min), 9)), 19)
    END::INT AS bin,
    range_min, range_max, sum(n)::BIGINT AS n_rows,
    sum(n) / sum(sum(n)) OVER (PARTITION BY target, split, variable) AS share
FROM ranged
GROUP BY target, split, variable, bin, range_min, range_max
