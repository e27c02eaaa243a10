-- The users whom reassignments connect, with the lowest id and the size of their group.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([before_row.user_id, after_row.user_id]) AS user_id,
        unnest([after_row.user_id, before_row.user_id]) AS other
    FROM {{activity_changes}}
    WHERE op = 'u' AND before_row.user_id <> after_row.user_id
        AND 1 NOT IN (before_row.user_id, after_row.user_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
