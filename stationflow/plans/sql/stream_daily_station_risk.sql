WITH flows AS (
    SELECT station_name, time_15min::DATE AS service_date,
        4 * hour(time_15min) + minute(time_15min) // 15 AS slot,
        sum(if(target = 'arrival', demand, -demand)) AS net, sum(demand) AS n_events
    FROM stream_demand_counts
    GROUP BY ALL
), balances AS (
    SELECT *, sum(coalesce(net, 0))
        OVER (PARTITION BY station_name, service_date ORDER BY slot)::BIGINT AS balance
    FROM (SELECT *, unnest(range(96)) AS slot FROM (SELECT DISTINCT station_name, service_date FROM flows))
    LEFT JOIN flows USING (station_name, service_date, slot)
)
SELECT station_name, service_date, greatest(0, -min(balance)) AS peak_deficit,
    first(slot ORDER BY balance, slot)::INT AS deficit_slot,
    greatest(0, max(balance)) AS peak_surplus,
    first(slot ORDER BY balance DESC, slot)::INT AS surplus_slot,
    arg_max(balance, slot) AS net_daily, sum(n_events)::BIGINT AS throughput,
    greatest(peak_deficit, peak_surplus) AS risk_score,
    if(peak_deficit >= peak_surplus, 'needs bikes', 'needs docks') AS direction
FROM balances
GROUP BY station_name, service_date
