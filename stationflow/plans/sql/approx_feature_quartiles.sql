SELECT target, variable AS feature, coalesce(max(n_total), 0)::BIGINT AS n_values,
    min(value) AS min_value,
    min(value) FILTER (n_so_far >= 0.25 * n_total) AS q25,
    min(value) FILTER (n_so_far >= 0.5 * n_total) AS q50,
    min(value) FILTER (n_so_far >= 0.75 * n_total) AS q75,
    max(value) AS max_value
FROM (
    SELECT *, sum(n) FILTER (value IS NOT NULL) OVER (PARTITION BY target, variable) AS n_total,
        sum(n) OVER (PARTITION BY target, variable ORDER BY value NULLS LAST) AS n_so_far
    FROM feature_counts
    WHERE split = 'train' AND variable <> 'demand'
)
GROUP BY target, variable
