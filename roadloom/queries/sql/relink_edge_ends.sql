WITH
-- include edge_lines,
ends AS (
    SELECT edge_id, 'source' AS side, source_vertex_id AS old_vertex_id, line[1].x AS x, line[1].y AS y FROM lines
    UNION ALL SELECT edge_id, 'target', target_vertex_id, line[-1].x, line[-1].y FROM lines
)
SELECT edge_id, side, old_vertex_id, vertex_id AS new_vertex_id
FROM ends LEFT JOIN network_vertices USING (x, y)
WHERE old_vertex_id IS DISTINCT FROM vertex_id
