WITH nodes AS (SELECT DISTINCT ON (node_id) * FROM map_nodes),
raw_ways AS (SELECT DISTINCT ON (osm_id) * FROM map_ways),
-- include layers,
-- include assembled_ways
SELECT target_table, imported.* REPLACE (cardinality(tags)::INT AS n_tags)
FROM imported JOIN layers USING (osm_id)
