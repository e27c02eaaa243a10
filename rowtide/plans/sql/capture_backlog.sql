-- The captured changes after the shop connector's last saved position, per table.
SELECT db_name, table_name, count(*) AS n_pending, min(changed_at) AS pending_since,
    first(log_file ORDER BY place) AS oldest_log_file, count(DISTINCT log_file) AS n_log_files
FROM (SELECT *, 'shop.' || db_name || '.' || table_name AS topic FROM {{ordered_changes}})
SEMI JOIN {{resume_capture_stream}} USING (topic, log_file, log_pos, log_row)
GROUP BY ALL
