-- The message of each row's last change.
SELECT topic, id, op, partition_no, msg_offset, msg_key, msg_value, appended_at, n_superseded
FROM {{last_deliveries}}
