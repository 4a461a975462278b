-- Every quarter hour from the first to the last demand of each target and split.
SELECT target, split,
    unnest(generate_series(min(d.time_15min), max(d.time_15min), INTERVAL 15 MINUTE)) AS time_15min
FROM ingest_demand d
GROUP BY target, split
