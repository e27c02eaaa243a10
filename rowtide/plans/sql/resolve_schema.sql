-- The definition in force at each distinct logged change.
SELECT c.db_name, c.table_name, id, op, c.log_file, c.log_pos, log_row,
    arg_max(schema_version, list_append(starts, schema_version)) AS schema_version
FROM {{ordered_changes}} AS c
LEFT JOIN (
    SELECT *, [regexp_extract(log_file, '[0-9]+$')::BIGINT, log_pos] AS starts FROM schema_history
) AS h ON h.db_name = c.db_name AND h.table_name = c.table_name AND starts <= place[1:2]
GROUP BY ALL
