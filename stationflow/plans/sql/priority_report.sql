SELECT priority, station_name, direction, round_even(risk_score, 1) AS risk_score,
    round_even(peak_deficit, 1) AS peak_deficit,
    printf('%02d:%02d', deficit_slot // 4, deficit_slot % 4 * 15) AS deficit_time,
    round_even(peak_surplus, 1) AS peak_surplus,
    printf('%02d:%02d', surplus_slot // 4, surplus_slot % 4 * 15) AS surplus_time,
    round_even(throughput, 0) AS throughput
FROM rebalancing_plan
WHERE priority <= 25
