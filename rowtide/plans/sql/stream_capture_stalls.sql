-- The neighbouring messages of a topic that lie over an hour apart.
SELECT topic, lag(appended_at) OVER (PARTITION BY topic ORDER BY appended_at) AS silent_from,
    appended_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM change_messages
WHERE starts_with(topic, 'shop.')
QUALIFY silent_until - silent_from > INTERVAL 3600 SECOND
