-- Every change once, and a tombstone after each delete, in log order within 64 partitions.
WITH changes AS (
    SELECT *, ((id % 64 + 64) % 64)::INT AS new_partition,
        regexp_extract(log_file, '[0-9]+$')::HUGEINT AS file_number
    FROM {{deliveries}}
    QUALIFY row_number() OVER (
        PARTITION BY topic, id, file_number, log_pos, log_row, op
        ORDER BY partition_no DESC, msg_offset DESC
    ) = 1
)
SELECT topic, new_partition,
    row_number() OVER (
        PARTITION BY topic, new_partition
        ORDER BY file_number, log_pos, log_row, strpos('rcud', op), id, is_tombstone
    ) - 1 AS new_offset,
    id, op, is_tombstone AS tombstone, partition_no, msg_offset,
    CASE WHEN NOT is_tombstone THEN msg_value END AS msg_value
FROM (
    SELECT *, false AS is_tombstone FROM changes
    UNION ALL
    SELECT *, true FROM changes WHERE op = 'd'
)
