WITH
-- include edge_lines,
densest AS (
    SELECT floor(xmin / 1024) * 1024 AS west, floor(ymin / 1024) * 1024 AS south
    FROM lines GROUP BY ALL ORDER BY count(*) DESC, west, south LIMIT 1
)
SELECT edge_id, osm_id, xmin, ymin, xmax, ymax,
    xmin <= west + 1024 AND west <= xmax AND ymin <= south + 1024 AND south <= ymax AS in_densest_square
FROM lines, densest
