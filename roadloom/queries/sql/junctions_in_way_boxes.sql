WITH
-- include road_lines,
-- include junctions
SELECT id AS osm_id, xmin, ymin, xmax, ymax, count(*) AS n_in_box, count(listed) AS n_listed
FROM lines JOIN junctions ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
LEFT JOIN (SELECT DISTINCT id, x, y, true AS listed FROM points) USING (id, x, y)
GROUP BY ALL
