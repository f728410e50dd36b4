-- Each stored road, with a null seq, followed by its distinct mutations.
states AS (
    SELECT osm_id, NULL AS seq, NULL AS committed_at, geometry, tags FROM road_ways
    UNION ALL
    SELECT DISTINCT ON (seq) osm_id, seq, committed_at, geometry, if(geometry IS NULL, NULL, tags) FROM way_mutations
)
