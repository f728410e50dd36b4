WITH
-- include road_lines
SELECT x, y FROM points WHERE is_interior GROUP BY ALL HAVING count(DISTINCT id) > 1
