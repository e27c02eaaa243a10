-- The actions that lie further behind the newest earlier one than each allowance.
WITH actions AS (
    SELECT event_type, max(epoch_us(occurred_at)) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(occurred_at) AS late_us
    FROM activity_inbox
    WHERE occurred_at IS NOT NULL
)
SELECT allowed_seconds, (SELECT count(*) FROM actions) AS n_actions,
    (SELECT count(*) FROM actions WHERE late_us > allowed_seconds * 1e6) AS n_late,
    (SELECT count(*) FROM actions WHERE late_us > allowed_seconds * 1e6 AND event_type = 'purchase')
        AS n_late_purchases
FROM (VALUES (10), (60), (600), (3600), (86400)) AS allowances (allowed_seconds)
