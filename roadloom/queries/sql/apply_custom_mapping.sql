WITH raw_ways AS (SELECT DISTINCT ON (osm_id) * FROM map_ways),
-- include layers
SELECT target_table, osm_id, matched_value, tags['name'] AS name, len(refs)::INT AS n_refs FROM layers
