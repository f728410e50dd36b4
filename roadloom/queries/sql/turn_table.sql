WITH
-- include edge_lines,
usable AS (
    FROM lines WHERE source_vertex_id IS NOT NULL AND target_vertex_id IS NOT NULL AND isfinite(cost) AND cost >= 0
),
runs AS (
    SELECT edge_id, name, forward, leaves, reaches,
           degrees(atan2(line[2].y - line[1].y, line[2].x - line[1].x)) AS first_heading,
           degrees(atan2(line[-1].y - line[-2].y, line[-1].x - line[-2].x)) AS last_heading
    FROM (
        SELECT edge_id, name, true AS forward, source_vertex_id AS leaves, target_vertex_id AS reaches, line
        FROM usable WHERE oneway IS DISTINCT FROM '-1'
        UNION ALL
        SELECT edge_id, name, false, target_vertex_id, source_vertex_id, list_reverse(line)
        FROM usable WHERE coalesce(oneway, '') NOT IN ('yes', 'true', '1')
    )
)
SELECT a.edge_id AS from_edge_id, a.forward AS from_forward, b.edge_id AS to_edge_id, b.forward AS to_forward,
       a.reaches AS vertex_id, (round(b.first_heading - a.last_heading)::INT + 539) % 360 - 179 AS angle,
       coalesce(a.name = b.name, false) AS same_name
FROM runs a JOIN runs b ON a.reaches = b.leaves AND a.edge_id != b.edge_id
