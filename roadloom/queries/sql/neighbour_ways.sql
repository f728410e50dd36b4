WITH
-- include changed_lines,
-- include neighbours
SELECT *, EXISTS (
    FROM points a JOIN points b USING (state, x, y) WHERE state = 'after' AND a.id = osm_id AND b.id = neighbour_id
) AS shares_point
FROM neighbours
WHERE osm_id != neighbour_id
