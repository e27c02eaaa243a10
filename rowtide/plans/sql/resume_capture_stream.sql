-- The messages of the captured changes after the shop connector's last saved position.
SELECT topic, id, op, log_file, log_pos, log_row, tombstone
FROM {{published_changes}}
WHERE coalesce([regexp_extract(log_file, '[0-9]+$')::BIGINT, log_pos, log_row] > (
    SELECT CASE WHEN log_file IS NOT NULL AND log_pos IS NOT NULL AND log_row IS NOT NULL
        THEN [regexp_extract(log_file, '[0-9]+$')::BIGINT, log_pos, log_row] END
    FROM capture_offsets WHERE connector = 'shop_capture' ORDER BY commit_no DESC LIMIT 1
), true)
