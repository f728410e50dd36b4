WITH edits AS (
    SELECT *, epoch_us(edited_at) - epoch_us(lag(edited_at) OVER (PARTITION BY editor_id ORDER BY edited_at)) AS pause
    FROM (SELECT DISTINCT ON (kind, element_id, version) * FROM element_changes WHERE editor_id IS NOT NULL)
)
SELECT editor_id, min(edited_at) AS first_edit, max(edited_at) AS last_edit, count(*) AS n_changes,
       count(*) FILTER (kind = 'way') AS n_way_changes, count(*) FILTER (action = 'delete') AS n_deletes
FROM (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY editor_id ORDER BY edited_at) AS session_no
    FROM edits
)
GROUP BY editor_id, session_no
