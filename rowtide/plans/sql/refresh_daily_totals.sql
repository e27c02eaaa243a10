-- The dates and event types whose totals differ after the merge.
WITH states AS (
    SELECT *, false AS is_new FROM activity_replica
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM {{merge_into_replica}}
)
SELECT event_time::DATE AS event_date, event_type,
    count(*) FILTER (NOT is_new) AS old_events, count(*) FILTER (is_new) AS new_events,
    coalesce(sum(round(product_price::DOUBLE * 100)) FILTER (NOT is_new), 0) / 100 AS old_total,
    coalesce(sum(round(product_price::DOUBLE * 100)) FILTER (is_new), 0) / 100 AS new_total
FROM states
WHERE op <> 'd'
GROUP BY event_date, event_type
HAVING old_events <> new_events OR old_total <> new_total
