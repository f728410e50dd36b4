WITH
-- include merged_nodes,
raw_ways AS (
    FROM (
        SELECT osm_id, refs, tags, version, false AS changed, false AS deleted FROM map_ways
        UNION ALL
        SELECT element_id, refs, tags, version, true, action = 'delete' FROM element_changes WHERE kind = 'way'
    )
    QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY coalesce(version, 0) DESC, changed) = 1
        AND NOT deleted AND map_contains(tags, 'highway')
),
-- include assembled_ways
FROM imported
