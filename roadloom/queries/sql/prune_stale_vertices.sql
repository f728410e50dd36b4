SELECT vertex_id, x, y
FROM network_vertices
ANTI JOIN (SELECT unnest([source_vertex_id, target_vertex_id]) AS vertex_id FROM network_edges) USING (vertex_id)
ANTI JOIN (SELECT unnest([geometry[1], geometry[-1]], recursive := true) FROM network_edges) USING (x, y)
