-- The statements that wrote at least five different rows.
SELECT db_name, table_name, log_file, log_pos, count(DISTINCT id) AS n_ids,
    count(*) FILTER (op = 'c') AS n_inserts, count(*) FILTER (op = 'u') AS n_updates,
    count(*) FILTER (op = 'd') AS n_deletes, min(changed_at) AS started_at
FROM (SELECT DISTINCT * FROM row_changes WHERE op <> 'r')
GROUP BY ALL
HAVING n_ids >= 5
