-- Each id's last change among the feed and the last finished read of its range.
WITH reads AS (
    FROM range_reads WHERE finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_from, id_to ORDER BY read_no DESC) = 1
), streamed AS (
    SELECT *, CASE WHEN op <> 'd' THEN after_row END AS image FROM change_feed
    WHERE db_name = 'shop' AND table_name = 'user_activity_log'
    QUALIFY row_number() OVER (PARTITION BY id, op, log_file, log_pos, log_row ORDER BY feed_no) = 1
)
SELECT * EXCLUDE (is_streamed), (sum(is_streamed) OVER (PARTITION BY id))::BIGINT AS n_streamed
FROM (
    SELECT id, image.*, op, log_file, log_pos, log_row, 1 AS is_streamed FROM streamed
    UNION ALL BY NAME
    SELECT range_rows.* EXCLUDE (read_no), 'r' AS op, log_file, log_pos, 0 AS log_row,
        0 AS is_streamed
    FROM range_rows JOIN reads USING (read_no)
)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY regexp_extract(log_file, '[0-9]+$')::BIGINT DESC, log_pos DESC, log_row DESC,
        strpos('rcud', op) DESC, is_streamed DESC
) = 1
