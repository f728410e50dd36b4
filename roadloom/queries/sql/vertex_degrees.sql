WITH ends AS (
    SELECT source_vertex_id AS vertex_id, target_vertex_id AS other, osm_id, true AS leaves FROM network_edges
    UNION ALL SELECT target_vertex_id, source_vertex_id, osm_id, false FROM network_edges
)
SELECT vertex_id, count(*) FILTER (leaves) AS out_degree, count(*) FILTER (NOT leaves) AS in_degree,
       count(DISTINCT nullif(other, vertex_id)) AS n_neighbours, count(DISTINCT osm_id) AS n_ways,
       ['unused', 'dead_end', 'through', 'intersection'][least(count(osm_id), 3) + 1] AS kind
FROM network_vertices LEFT JOIN ends USING (vertex_id)
GROUP BY vertex_id
