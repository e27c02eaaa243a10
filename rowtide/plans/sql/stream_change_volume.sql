-- The distinct changes per table, hour and op.
SELECT db_name, table_name, date_trunc('hour', changed_at) AS hour_start,
    count(*) FILTER (op = 'r') AS n_reads, count(*) FILTER (op = 'c') AS n_inserts,
    count(*) FILTER (op = 'u') AS n_updates, count(*) FILTER (op = 'd') AS n_deletes,
    n_inserts - n_deletes AS net_rows
FROM (SELECT DISTINCT * FROM row_changes)
GROUP BY db_name, table_name, hour_start
