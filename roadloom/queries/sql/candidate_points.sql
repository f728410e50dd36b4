WITH
-- include changed_lines,
-- include neighbours
SELECT DISTINCT id AS osm_id, x, y, neighbour_changed AS changed
FROM points JOIN neighbours ON id = neighbour_id
WHERE state = 'after' AND is_interior
