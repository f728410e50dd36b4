SELECT edge_id AS id, source_vertex_id AS source, target_vertex_id AS target, cost
FROM network_edges
WHERE source_vertex_id IN (SELECT vertex_id FROM network_vertices)
  AND target_vertex_id IN (SELECT vertex_id FROM network_vertices)
  AND isfinite(cost) AND cost >= 0
