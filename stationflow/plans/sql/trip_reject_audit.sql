SELECT delivered_on, count(*) AS n_trips,
    count(*) FILTER (reason = 'no_station') AS n_no_station,
    count(*) FILTER (reason = 'no_time') AS n_no_time,
    count(*) FILTER (reason = 'not_positive') AS n_not_positive,
    count(*) FILTER (reason = 'too_long') AS n_too_long,
    count(*) FILTER (reason IS NULL) AS n_kept,
    n_kept / n_trips AS kept_share
FROM judged_trips
GROUP BY delivered_on
