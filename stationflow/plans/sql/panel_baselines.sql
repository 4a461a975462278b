-- The four historical averages of every panel row. A train row is left out of groups that hold it.
WITH shifted AS (
    SELECT *, (96 * dayofweek + slot_of_day - shift + 672) % 672 AS point, (split = 'train')::INT AS own
    FROM (SELECT *, unnest([0, 1, 4, 96]) AS shift FROM complete_grid)
), means AS (
    SELECT g.target, g.split, g.station_name, g.time_15min, g.demand, shift, coalesce(
        (w.demand_sum - if(shift = 0, own * demand, 0)) / nullif(w.n_rows - if(shift = 0, own, 0), 0),
        (d.demand_sum - if(shift % 96 = 0, own * demand, 0))
            / nullif(d.n_rows - if(shift % 96 = 0, own, 0), 0),
        (s.demand_sum - own * demand) / nullif(s.n_rows - own, 0),
        (o.demand_sum - own * demand) / nullif(o.n_rows - own, 0),
        own * demand) AS mean
    FROM shifted g
    LEFT JOIN (FROM profile_stats WHERE level = 'station_weekday_slot') w
        ON w.target = g.target AND w.station_name = g.station_name
        AND 96 * w.dayofweek + w.slot_of_day = point
    LEFT JOIN (FROM profile_stats WHERE level = 'station_slot') d
        ON d.target = g.target AND d.station_name = g.station_name AND d.slot_of_day = point % 96
    LEFT JOIN (FROM profile_stats WHERE level = 'station') s
        ON s.target = g.target AND s.station_name = g.station_name
    LEFT JOIN (FROM profile_stats WHERE level = 'overall') o ON o.target = g.target
)
SELECT target, split, station_name, time_15min, demand,
    max(mean) FILTER (shift = 0) AS hist_avg_demand,
    max(mean) FILTER (shift = 1) AS baseline_prev_15min,
    max(mean) FILTER (shift = 4) AS baseline_prev_1h,
    max(mean) FILTER (shift = 96) AS baseline_yesterday_same_slot
FROM means
GROUP BY ALL
