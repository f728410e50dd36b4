drawn AS (SELECT 'before' AS state, osm_id AS id, geometry, tags FROM road_ways),
-- include lines
