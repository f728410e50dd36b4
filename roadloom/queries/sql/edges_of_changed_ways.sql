WITH
-- include changed_lines,
-- include junctions,
-- include pieces
SELECT osm_id, seg_no, source.x AS source_x, source.y AS source_y, target.x AS target_x, target.y AS target_y,
       len(piece)::INT AS n_points, if(tags IS NULL, NULL, length) AS cost, tags['highway'] AS highway,
       tags['name'] AS name, if(new_geometry IS NULL, 'deleted', 'replaced') AS fate
FROM pieces JOIN last_changes ON id = osm_id
WHERE state = 'before'
