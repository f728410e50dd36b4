WITH nodes AS (SELECT DISTINCT ON (node_id) * FROM map_nodes),
raw_ways AS (SELECT DISTINCT ON (osm_id) * FROM map_ways WHERE map_contains(tags, 'highway')),
-- include assembled_ways
FROM imported
