-- The valid changes in the topics.
SELECT topic, partition_no, msg_offset, op, log_file, log_pos, log_row, changed_at,
    id, user_id, product_id, product_name, product_price, event_type, event_time
FROM {{deliveries}}
