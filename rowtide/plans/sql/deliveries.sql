-- The valid changes in the topics, with their position and their order as comparable lists.
SELECT *, epoch_ms(change_ms) AS changed_at, epoch_ms(event_ms) AS event_time,
    [regexp_extract(log_file, '[0-9]+$')::BIGINT, log_pos, log_row] AS place,
    place || [strpos('rcud', op), partition_no, msg_offset] AS delivery_order,
    floor((epoch_us(appended_at) - change_ms * 1000) / 1000)::BIGINT AS lag_ms
FROM {{checked_messages}}
WHERE reason IS NULL
