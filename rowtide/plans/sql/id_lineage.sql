-- Each change of primary key, followed to the end of its chain.
WITH RECURSIVE moves AS (
    SELECT db_name, table_name, log_file, log_pos, log_row, place,
        min(id) FILTER (op = 'd') AS old_id, min(id) FILTER (op = 'c') AS new_id
    FROM {{ordered_changes}}
    GROUP BY ALL
    HAVING count(*) FILTER (op = 'd') = 1 AND count(*) FILTER (op = 'c') = 1 AND old_id <> new_id
), linked AS (
    SELECT *, (
        SELECT min(n.place) FROM moves AS n
        WHERE n.db_name = m.db_name AND n.table_name = m.table_name AND n.old_id = m.new_id
            AND n.place > m.place
    ) AS successor
    FROM moves AS m
), walks AS (
    SELECT *, new_id AS final_id, 1::BIGINT AS n_moves FROM linked
    UNION ALL
    SELECT w.* REPLACE (n.successor AS successor, n.new_id AS final_id, w.n_moves + 1 AS n_moves)
    FROM walks AS w JOIN linked AS n
        ON n.db_name = w.db_name AND n.table_name = w.table_name AND n.place = w.successor
)
SELECT * EXCLUDE (place, successor) FROM walks WHERE successor IS NULL
