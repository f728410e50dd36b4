WITH
-- include road_lines,
loose AS (FROM points QUALIFY count(*) OVER (PARTITION BY x, y) = 1 AND is_end),
near AS (
    SELECT e.id AS osm_id, if(e.pos = 0, 'start', 'end') AS side, x, y, s.id AS other,
           least(greatest(((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy), 0), 1) AS t,
           sqrt((x - x1 - t * dx) ^ 2 + (y - y1 - t * dy) ^ 2) AS distance
    FROM loose e JOIN segments s ON x BETWEEN xmin - 3 AND xmax + 3 AND y BETWEEN ymin - 3 AND ymax + 3
    WHERE e.id != s.id
)
SELECT osm_id, side, x, y, min(other) AS near_osm_id, gap
FROM (SELECT *, min(distance) OVER (PARTITION BY osm_id, side) AS gap FROM near)
WHERE distance <= gap + 0.000001 AND gap > 0.001 AND gap <= 2
GROUP BY ALL
