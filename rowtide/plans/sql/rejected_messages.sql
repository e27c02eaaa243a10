-- The messages that cannot be decoded.
SELECT topic, partition_no, msg_offset, reason, msg_key, msg_value
FROM {{checked_messages}}
WHERE reason IS NOT NULL
