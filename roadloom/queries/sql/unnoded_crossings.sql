WITH
-- include road_lines,
level AS (
    SELECT segments.*, coalesce(tags['layer'], '0') AS layer
    FROM segments JOIN lines USING (id)
    WHERE coalesce(tags['bridge'], 'no') = 'no' AND coalesce(tags['tunnel'], 'no') = 'no'
),
near AS (
    SELECT a.id AS osm_id_a, a.pos AS pos_a, b.id AS osm_id_b, b.pos AS pos_b, [a.layer, b.layer] AS layers,
           nullif(a.dx * b.dy - a.dy * b.dx, 0) AS turn,
           ((b.x1 - a.x1) * b.dy - (b.y1 - a.y1) * b.dx) / turn AS along_a,
           ((b.x1 - a.x1) * a.dy - (b.y1 - a.y1) * a.dx) / turn AS along_b,
           a.x1 + along_a * a.dx AS x, a.y1 + along_a * a.dy AS y
    FROM level a JOIN level b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
)
SELECT osm_id_a, pos_a, osm_id_b, pos_b, x, y
FROM near
WHERE osm_id_a - osm_id_b < 0 AND layers[1] = layers[2] AND along_a > 0 AND along_a < 1 AND along_b > 0 AND along_b < 1
