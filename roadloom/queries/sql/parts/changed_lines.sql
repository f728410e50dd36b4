-- The roads before and after the change log.
last_changes AS (FROM way_change_log QUALIFY seq = max(seq) OVER (PARTITION BY osm_id)),
drawn AS (
    SELECT *, id IN (SELECT osm_id FROM last_changes) AS logged
    FROM (
        SELECT 'before' AS state, osm_id AS id, geometry, tags FROM road_ways
        UNION ALL SELECT 'after', * FROM road_ways ANTI JOIN last_changes USING (osm_id)
        UNION ALL SELECT 'after', osm_id, new_geometry, new_tags FROM last_changes
    )
),
-- include lines
