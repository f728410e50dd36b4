WITH kept AS (
    SELECT DISTINCT ON (osm_id) osm_id, cardinality(tags) AS n,
           [concat(e.key, '=', e.value) FOR e IN map_entries(tags)
            IF NOT (e.key = 'created_by' OR e.key ^@ 'source' OR e.key ^@ 'tiger:')] AS texts
    FROM map_ways
)
SELECT osm_id, list_sort(texts) AS tags, (n - len(texts))::INT AS n_removed FROM kept
