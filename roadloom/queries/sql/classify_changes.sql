WITH
-- include net_changes
SELECT osm_id, 'remove' AS step, old_points AS n_points, old_length AS length
FROM sized WHERE op IN ('delete', 'update')
UNION ALL
SELECT osm_id, 'add', new_points, new_length FROM sized WHERE op IN ('insert', 'update')
