WITH
-- include road_lines,
-- include junctions
SELECT id AS osm_id, pos, x, y, from_start FROM passages WHERE NOT listed
