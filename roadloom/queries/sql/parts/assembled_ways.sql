-- The lines of raw_ways(osm_id, refs, tags) over nodes(node_id, lon_e7, lat_e7), or why there is none.
resolved AS (
    SELECT osm_id, count(*) FILTER (lon_e7 IS NULL OR lat_e7 IS NULL) AS n_missing,
           bool_or(off_map) AS off_map, count(DISTINCT (lon_e7, lat_e7)) AS n_places,
           list({x: 6378137 * radians(lon_e7 / 1e7), y: 6378137 * asinh(tan(radians(if(off_map, 0, lat_e7) / 1e7)))}
                ORDER BY pos) AS geometry
    FROM (SELECT osm_id, unnest(refs) AS node_id, unnest(range(len(refs))) AS pos FROM raw_ways)
    LEFT JOIN (SELECT *, abs(lon_e7) > 1800000000 OR abs(lat_e7) > 850600000 AS off_map FROM nodes) USING (node_id)
    GROUP BY osm_id
),
assembled AS (
    SELECT *, CASE WHEN n_missing > 0 THEN 'missing_node'
                   WHEN off_map THEN 'bad_coordinate'
                   WHEN coalesce(n_places, 0) < 2 THEN 'too_short'
                   WHEN refs[1] = refs[-1] AND tags['area'] = 'yes' THEN 'area' END AS reason
    FROM raw_ways LEFT JOIN resolved USING (osm_id)
),
drawn AS (SELECT 'imported' AS state, osm_id AS id, geometry, tags FROM assembled WHERE reason IS NULL),
-- include lines,
imported AS (
    SELECT id AS osm_id, len(line)::INT AS n_points, line[1].x AS start_x, line[1].y AS start_y,
           line[-1].x AS end_x, line[-1].y AS end_y, length,
           len([k FOR k IN map_keys(tags) IF NOT (k = 'created_by' OR k ^@ 'source' OR k ^@ 'tiger:')])::INT AS n_tags,
           tags['highway'] AS highway, tags['name'] AS name
    FROM lines
)
