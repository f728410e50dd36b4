WITH
-- include way_states,
images AS (
    SELECT DISTINCT ON (osm_id) *, geometry AS old_geometry, geometry AS new_geometry
    FROM states
    ORDER BY seq DESC NULLS LAST
),
-- include image_sizes
SELECT osm_id, seq AS last_seq, new_points AS n_points, new_length AS length, cardinality(tags)::INT AS n_tags,
       tags['highway'] AS highway, tags['name'] AS name
FROM sized
WHERE geometry IS NOT NULL
