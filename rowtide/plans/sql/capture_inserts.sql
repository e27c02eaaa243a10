-- The log rows above the replica's highest id, as inserts.
SELECT id, db_name, table_name, 'c' AS op, id AS log_pos, before_row, after_row
FROM {{snapshot_changes}}
WHERE coalesce(id > (SELECT max(id) FROM activity_replica), true)
