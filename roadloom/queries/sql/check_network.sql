WITH
-- include edge_lines,
edges AS (
    SELECT e.*, line, s.x AS sx, s.y AS sy, t.x AS tx, t.y AS ty
    FROM network_edges e
    LEFT JOIN lines USING (edge_id)
    LEFT JOIN network_vertices s ON s.vertex_id = e.source_vertex_id
    LEFT JOIN network_vertices t ON t.vertex_id = e.target_vertex_id
),
named AS (SELECT unnest([source_vertex_id, target_vertex_id]) AS vertex_id FROM edges)
SELECT 'duplicate_edge_id' AS rule, count(*) - count(DISTINCT edge_id) AS violations FROM network_edges
UNION ALL SELECT 'duplicate_vertex_id', count(*) - count(DISTINCT vertex_id) FROM network_vertices
UNION ALL SELECT 'duplicate_point', count(*) - count(DISTINCT (x, y)) FROM network_vertices
UNION ALL SELECT 'unused_vertex', count(*) FROM network_vertices ANTI JOIN named USING (vertex_id)
UNION ALL SELECT 'null_osm_id', count(*) FROM edges WHERE osm_id IS NULL
UNION ALL SELECT 'bad_line', count(*) FROM edges WHERE line IS NULL
UNION ALL SELECT 'null_vertex', count(*) FROM edges WHERE source_vertex_id IS NULL OR target_vertex_id IS NULL
UNION ALL SELECT 'unknown_vertex', count(*) FROM edges
    WHERE (source_vertex_id IS NOT NULL AND sx IS NULL) OR (target_vertex_id IS NOT NULL AND tx IS NULL)
UNION ALL SELECT 'misplaced_vertex', count(*) FROM edges
    WHERE sx != line[1].x OR sy != line[1].y OR tx != line[-1].x OR ty != line[-1].y
UNION ALL SELECT 'bad_cost', count(*) FROM edges WHERE cost IS NULL OR cost < 0 OR NOT isfinite(cost)
