-- What becomes of each exported line when it is loaded into the log.
WITH lines AS (
    SELECT line_no, id, is_valid AND id IS NOT NULL AS is_valid
    FROM {{conform_rows}} JOIN {{validate_rows}} USING (line_no)
)
SELECT line_no, id,
    CASE WHEN NOT is_valid THEN 'invalid'
        WHEN id IN (SELECT id FROM user_activity_log) THEN 'id_taken'
        WHEN row_number() OVER (PARTITION BY id, is_valid ORDER BY line_no) > 1 THEN 'id_repeated'
        ELSE 'loaded' END AS outcome
FROM lines
