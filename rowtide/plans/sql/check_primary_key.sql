-- The export's null and repeated ids.
SELECT id, count(*) AS n_lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM {{conform_rows}}
GROUP BY id
HAVING id IS NULL OR count(*) > 1
