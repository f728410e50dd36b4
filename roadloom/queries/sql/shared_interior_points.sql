WITH
-- include road_lines,
interior AS (SELECT DISTINCT id, x, y FROM points WHERE is_interior)
SELECT a.id AS osm_id_a, b.id AS osm_id_b, count(*) AS n_common, min(a.x) AS x, first(a.y ORDER BY a.x, a.y) AS y
FROM interior a JOIN interior b ON a.x = b.x AND a.y = b.y AND a.id < b.id
GROUP BY a.id, b.id
