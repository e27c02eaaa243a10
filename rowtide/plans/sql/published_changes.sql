-- The messages of the captured changes, numbered per key in log order.
WITH messages AS (
    SELECT *, 'shop.' || db_name || '.' || table_name AS topic,
        unnest(if(op = 'd', [false, true], [false])) AS tombstone
    FROM {{ordered_changes}} SEMI JOIN {{filter_captured}} USING (db_name, table_name)
)
SELECT topic, id, row_number() OVER (PARTITION BY topic, id ORDER BY log_order, tombstone) AS seq,
    op, log_file, log_pos, log_row, tombstone,
    CASE WHEN NOT tombstone THEN epoch_ms(after_row.event_time) END AS event_ms
FROM messages
