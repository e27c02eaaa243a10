-- Each id's last state among the replica and the activity log's changes.
SELECT * EXCLUDE (is_stored)
FROM (
    SELECT *, true AS is_stored FROM activity_replica
    UNION ALL BY NAME
    SELECT id, image.*, op, log_file, log_pos, log_row, false AS is_stored
    FROM (SELECT *, CASE WHEN op <> 'd' THEN after_row END AS image FROM {{activity_changes}})
)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY regexp_extract(log_file, '[0-9]+$')::BIGINT DESC, log_pos DESC, log_row DESC,
        strpos('rcud', op) DESC, is_stored DESC
) = 1
