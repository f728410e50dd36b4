WITH newest AS (SELECT DISTINCT ON (kind, element_id) * FROM element_changes ORDER BY version DESC),
hit AS (
    SELECT DISTINCT node_id, action = 'delete' AS gone
    FROM map_nodes n JOIN newest c ON kind = 'node' AND element_id = node_id AND c.version > coalesce(n.version, 0)
    WHERE gone OR c.lon_e7 IS DISTINCT FROM n.lon_e7 OR c.lat_e7 IS DISTINCT FROM n.lat_e7
)
SELECT osm_id, count(DISTINCT node_id) FILTER (NOT gone) AS n_moved,
       count(DISTINCT node_id) FILTER (gone) AS n_deleted,
       coalesce(bool_or(c.version > coalesce(w.version, 0)), false) AS also_edited
FROM (SELECT osm_id, version, unnest(refs) AS node_id FROM map_ways WHERE map_contains(tags, 'highway')) w
JOIN hit USING (node_id)
LEFT JOIN newest c ON kind = 'way' AND element_id = osm_id
GROUP BY osm_id
