WITH
-- include way_states,
images AS (
    SELECT seq, osm_id, tags, geometry AS new_geometry,
           lag(geometry) OVER (PARTITION BY osm_id ORDER BY seq NULLS FIRST) AS old_geometry
    FROM states
),
-- include image_sizes
SELECT seq, osm_id, op, old_points, old_length, new_points, new_length,
       cardinality(tags)::INT AS n_new_tags, tags['highway'] AS new_highway
FROM sized
WHERE seq IS NOT NULL AND op != 'none'
