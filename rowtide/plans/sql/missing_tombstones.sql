-- The deletes that no tombstone of their id follows in their partition.
WITH tombstones AS (
    SELECT topic, partition_no, msg_offset, TRY_CAST(msg_key AS JSON) AS parsed,
        TRY_CAST(regexp_extract(
            json_extract(coalesce(json_extract(parsed, '$.payload'), parsed), '$.id'), '^-?\d+$'
        ) AS BIGINT) AS id
    FROM change_messages
    WHERE msg_value IS NULL
)
SELECT topic, partition_no, msg_offset, id, appended_at
FROM {{deliveries}} AS d
WHERE op = 'd' AND NOT EXISTS (
    SELECT 1 FROM tombstones AS t
    WHERE t.topic = d.topic AND t.partition_no = d.partition_no AND t.id = d.id
        AND t.msg_offset > d.msg_offset
)
