nodes AS (
    FROM (
        SELECT node_id, lon_e7, lat_e7, version, false AS changed, false AS deleted FROM map_nodes
        UNION ALL
        SELECT element_id, lon_e7, lat_e7, version, true, action = 'delete' FROM element_changes WHERE kind = 'node'
    )
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY coalesce(version, 0) DESC, changed) = 1 AND NOT deleted
)
