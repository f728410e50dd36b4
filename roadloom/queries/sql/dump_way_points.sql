WITH
-- include road_lines
SELECT p.id AS osm_id, p.pos, x, y, CASE WHEN p.pos = 0 THEN 'start' WHEN is_end THEN 'end' ELSE 'inner' END AS role,
       sum(coalesce(length, 0)) OVER (PARTITION BY p.id ORDER BY p.pos) AS along
FROM points p LEFT JOIN segments s ON p.id = s.id AND p.pos = s.pos + 1
