-- The holes in the activity log's ids, with the deleted ids in each.
WITH gaps AS (
    SELECT id + 1 AS gap_start, lead(id) OVER (ORDER BY id) - 1 AS gap_end
    FROM user_activity_log
    QUALIFY gap_end >= gap_start
)
SELECT gap_start, gap_end, count(id) AS n_deleted, count(id) = gap_end - gap_start + 1 AS explained
FROM gaps
LEFT JOIN (SELECT DISTINCT id FROM {{activity_changes}} WHERE op = 'd')
    ON id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
