WITH
-- include edge_lines
SELECT edge_id, source_vertex_id, target_vertex_id, cost, [p.x FOR p IN line] AS xs, [p.y FOR p IN line] AS ys,
    highway, name, oneway
FROM lines
