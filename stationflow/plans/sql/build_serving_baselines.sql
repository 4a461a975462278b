WITH shifted AS (
    SELECT *, (96 * dayofweek + slot_of_day - shift + 672) % 672 AS point
    FROM (
        SELECT DISTINCT target, station_name, dayofweek, slot_of_day, latitude, longitude,
            unnest([0, 1, 4, 96]) AS shift
        FROM complete_grid WHERE split = 'train'
    )
), means AS (
    SELECT g.*,
        coalesce(w.demand_sum / w.n_rows, d.demand_sum / d.n_rows, s.demand_sum / s.n_rows) AS mean
    FROM shifted g
    LEFT JOIN (FROM profile_stats WHERE level = 'station_weekday_slot') w
        ON w.target = g.target AND w.station_name = g.station_name
        AND 96 * w.dayofweek + w.slot_of_day = point
    LEFT JOIN (FROM profile_stats WHERE level = 'station_slot') d
        ON d.target = g.target AND d.station_name = g.station_name AND d.slot_of_day = point % 96
    LEFT JOIN (FROM profile_stats WHERE level = 'station') s
        ON s.target = g.target AND s.station_name = g.station_name
)
SELECT target, station_name, dayofweek, slot_of_day, latitude, longitude,
    round(sin(2 * pi() * slot_of_day / 96), 9) + 0 AS slot_sin,
    round(cos(2 * pi() * slot_of_day / 96), 9) + 0 AS slot_cos,
    max(mean) FILTER (shift = 0) AS hist_avg_demand,
    max(mean) FILTER (shift = 1) AS baseline_prev_15min,
    max(mean) FILTER (shift = 4) AS baseline_prev_1h,
    max(mean) FILTER (shift = 96) AS baseline_yesterday_same_slot
FROM means
GROUP BY ALL
