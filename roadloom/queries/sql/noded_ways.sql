WITH
-- include road_lines,
-- include junctions
SELECT id AS osm_id, list(x ORDER BY pos, from_start) AS xs, list(y ORDER BY pos, from_start) AS ys,
       (count(*) FILTER (from_start > 0))::INT AS n_inserted
FROM (
    SELECT id, pos, x, y, from_start FROM passages WHERE NOT listed
    UNION ALL SELECT id, pos, x, y, 0 FROM points
)
GROUP BY id
