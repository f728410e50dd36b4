WITH drawn AS (
    SELECT 'old' AS state, seq AS id, old_geometry AS geometry FROM way_change_log
    UNION ALL SELECT 'new', seq, new_geometry FROM way_change_log
),
-- include lines,
corners AS (
    SELECT id, [least(greatest(floor((v + 20037508.342789244e0) / (20037508.342789244e0 / 8192)), 0), 16383)::INT
                FOR v IN [xmin, xmax, -ymax, -ymin]] AS tile
    FROM segments
)
SELECT tile_x::INT AS tile_x, tile_y::INT AS tile_y, count(DISTINCT seq) AS n_changes,
       count(DISTINCT osm_id) AS n_ways, max(seq) AS last_seq
FROM (
    SELECT id AS seq, tile_x, unnest(generate_series(tile[3], tile[4])) AS tile_y
    FROM (SELECT *, unnest(generate_series(tile[1], tile[2])) AS tile_x FROM corners)
) JOIN way_change_log USING (seq)
GROUP BY ALL
