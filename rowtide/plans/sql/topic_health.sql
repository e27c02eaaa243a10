-- Lost offsets, redeliveries and out-of-order changes per topic partition.
WITH changes AS (
    SELECT topic, partition_no, msg_offset,
        row_number() OVER (PARTITION BY topic, partition_no, id, op, place ORDER BY msg_offset) > 1
            AS is_repeat,
        max(place) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) > place AS is_behind
    FROM {{deliveries}}
)
SELECT topic, partition_no, count(*) AS n_messages,
    count(*) FILTER (msg_value IS NULL) AS n_tombstones,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS n_missing, count(is_repeat) AS n_valid,
    count(*) FILTER (is_repeat) AS n_redelivered,
    count(*) FILTER (is_behind AND NOT is_repeat) AS n_out_of_order
FROM (SELECT DISTINCT * FROM change_messages)
LEFT JOIN changes USING (topic, partition_no, msg_offset)
GROUP BY ALL
