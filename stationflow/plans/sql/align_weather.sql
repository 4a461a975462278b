SELECT target, t.split, time_15min,
    last_value(COLUMNS('^(temp|precip|wind|relative|weather)') IGNORE NULLS)
        OVER (PARTITION BY target, t.split ORDER BY time_15min)
FROM panel_times t
LEFT JOIN ingest_weather USING (time_15min)
