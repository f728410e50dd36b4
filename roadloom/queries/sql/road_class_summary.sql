WITH
-- include road_lines,
-- include junctions,
-- include pieces
SELECT tags['highway'] AS highway, count(DISTINCT id) AS n_ways, count(*) AS n_edges,
       list_unique(flatten(list([source, target])))::BIGINT AS n_vertices, sum(length) AS total_length
FROM pieces
GROUP BY ALL
