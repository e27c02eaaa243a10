-- The distinct messages per topic and date.
SELECT topic, appended_at::DATE AS append_date, count(*) AS n_messages,
    count(*) FILTER (msg_value IS NULL) AS n_tombstones,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM change_messages)
GROUP BY ALL
