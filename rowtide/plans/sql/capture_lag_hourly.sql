-- The lag of each change's first delivery, per topic and hour.
SELECT topic, date_trunc('hour', changed_at) AS hour_start, count(*) AS n_changes,
    sum(lag_ms)::BIGINT / count(*) AS mean_lag_ms, max(lag_ms) AS max_lag_ms,
    count(*) FILTER (lag_ms > 60000) AS n_slow
FROM (
    SELECT topic, id, op, log_file, log_pos, log_row, changed_at, min(lag_ms) AS lag_ms
    FROM {{deliveries}}
    WHERE op <> 'r'
    GROUP BY ALL
)
GROUP BY ALL
