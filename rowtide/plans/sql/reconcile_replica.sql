-- The merged replica against the activity log, per thousand ids.
WITH caught_up AS (
    SELECT id, struct_pack(user_id, product_id, product_name, product_price, event_type, event_time)
        AS image
    FROM {{merge_into_replica}}
    WHERE op <> 'd'
)
SELECT id - (id % 1000 + 1000) % 1000 AS range_start,
    count(s.id) AS n_source, count(r.id) AS n_replica,
    count(*) FILTER (r.id IS NULL) AS n_missing, count(*) FILTER (s.id IS NULL) AS n_extra,
    count(*) FILTER (s.id = r.id AND s.image IS DISTINCT FROM r.image) AS n_different,
    n_missing + n_extra + n_different = 0 AS in_sync
FROM {{activity_images}} AS s FULL JOIN caught_up AS r USING (id)
GROUP BY range_start
