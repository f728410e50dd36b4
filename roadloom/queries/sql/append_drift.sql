WITH
-- include changed_lines,
-- include junctions,
cuts AS (
    SELECT id, logged, pos, x, y, bool_or(junction_state = 'after') AS in_rebuild,
           logged OR bool_or(junction_state = 'before') AS in_append
    FROM passages JOIN lines USING (state, id)
    WHERE state = 'after' AND NOT is_end
    GROUP BY id, logged, pos, x, y
)
SELECT id AS osm_id, logged, count(*) FILTER (in_rebuild) AS missing_cuts, count(*) FILTER (in_append) AS surplus_cuts
FROM cuts
WHERE in_rebuild != in_append
GROUP BY ALL
