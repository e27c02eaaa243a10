-- The active users of each weekly cohort in each later week.
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS active_week
    FROM user_activity_log
), cohorts AS (
    SELECT user_id, min(active_week) AS cohort_week,
        count(*) OVER (PARTITION BY min(active_week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INT AS weeks_later, count(*) AS n_active,
    cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_size
