WITH
-- include net_changes
SELECT seq, osm_id,
       CASE WHEN log.old_geometry IS NULL AND log.new_geometry IS NULL THEN 'none'
            WHEN log.old_geometry IS NULL THEN 'insert' WHEN log.new_geometry IS NULL THEN 'delete'
            ELSE 'update' END AS op,
       seq < last_seq AS superseded, sized.op AS net_op, old_points, old_length, new_points, new_length
FROM way_change_log log JOIN sized USING (osm_id)
