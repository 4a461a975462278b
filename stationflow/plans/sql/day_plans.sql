-- The ranked plan of each day that has trajectories.
WITH risks AS (
    SELECT purpose, id, station_name, latitude, longitude,
        greatest(0, 0 - min(cumulative)) AS peak_deficit,
        first(slot_of_day ORDER BY cumulative, slot_of_day) AS deficit_slot,
        greatest(0, max(cumulative)) AS peak_surplus,
        first(slot_of_day ORDER BY cumulative DESC, slot_of_day) AS surplus_slot,
        arg_max(cumulative, slot_of_day) AS net_daily, sum(dep_pred + arr_pred) AS throughput,
        greatest(peak_deficit, peak_surplus) AS risk_score,
        if(peak_deficit >= peak_surplus, 'needs bikes', 'needs docks') AS direction
    FROM day_trajectories
    GROUP BY purpose, id, station_name, latitude, longitude
)
SELECT purpose, id,
    (row_number() OVER (PARTITION BY purpose, id ORDER BY risk_score DESC, station_name))::INT
        AS priority,
    * EXCLUDE (purpose, id)
FROM risks
