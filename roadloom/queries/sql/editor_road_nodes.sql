WITH used AS (
    SELECT node_id, count(DISTINCT osm_id) FILTER (is_road) AS n_roads
    FROM (SELECT osm_id, map_contains(tags, 'highway') AS is_road, unnest(refs) AS node_id FROM map_ways)
    GROUP BY node_id
)
SELECT editor_id, count(*) AS n_nodes, count(*) FILTER (n_roads > 0) AS n_road_nodes,
       count(*) FILTER (n_roads > 1) AS n_shared_nodes, count(*) FILTER (n_roads IS NULL) AS n_unused,
       max(edited_at) AS last_edited_at
FROM (SELECT DISTINCT * FROM map_nodes) LEFT JOIN used USING (node_id)
GROUP BY editor_id
