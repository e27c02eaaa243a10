-- The changes that turn the replica's live rows into the log.
WITH stale AS (
    SELECT id, struct_pack(user_id, product_id, product_name, product_price, event_type, event_time)
        AS image
    FROM activity_replica WHERE op <> 'd'
)
SELECT id,
    CASE WHEN stale.id IS NULL THEN 'c' WHEN fresh.id IS NULL THEN 'd' ELSE 'u' END AS op,
    stale.image AS before_row, fresh.image AS after_row
FROM stale FULL JOIN {{activity_images}} AS fresh USING (id)
WHERE stale.image IS DISTINCT FROM fresh.image
