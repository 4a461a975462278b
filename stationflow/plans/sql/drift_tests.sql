-- The Kolmogorov-Smirnov test of each variable in each later split against the train split.
WITH sides AS (
    SELECT target, later.split, variable, round(value, 9) AS x,
        coalesce(sum(n) FILTER (c.split = 'train' AND value IS NOT NULL), 0) AS a,
        coalesce(sum(n) FILTER (c.split = later.split AND value IS NOT NULL), 0) AS b
    FROM value_counts c
    JOIN (SELECT DISTINCT target, split FROM value_counts WHERE split <> 'train') later USING (target)
    GROUP BY target, later.split, variable, x
), gaps AS (
    SELECT *, abs(sum(a) OVER (test ORDER BY x) / nullif(sum(a) OVER test, 0)
        - sum(b) OVER (test ORDER BY x) / nullif(sum(b) OVER test, 0)) AS gap
    FROM sides
    WINDOW test AS (PARTITION BY target, split, variable)
), tests AS (
    SELECT target, split, variable, sum(x * a) / nullif(sum(a), 0) AS ref_mean,
        sum(x * b) / nullif(sum(b), 0) AS cur_mean, sum(a)::BIGINT AS n_ref, sum(b)::BIGINT AS n_cur,
        max(gap) AS ks_stat, sqrt(n_ref::DOUBLE * n_cur / (n_ref + n_cur)) AS e,
        e * ks_stat + 1 / (6 * e) AS z
    FROM gaps
    GROUP BY target, split, variable
), series AS (
    SELECT * EXCLUDE (e, z), if(z < 0.2, 1, round(2 * list_sum(list_transform(range(1, 101),
        lambda k: pow(-1, k - 1) * exp(-2 * k * k * z * z))), 9)) AS p_value
    FROM tests
)
SELECT *, coalesce(p_value < 0.05, false) AS drift FROM series
