WITH
-- include edge_lines,
-- include positions,
measured AS (
    SELECT *, sum(length) OVER (PARTITION BY id ORDER BY pos) - length AS passed,
           sum(length) OVER (PARTITION BY id) AS whole
    FROM segments
),
near AS (
    SELECT *, least(greatest(((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy), 0), 1) AS t,
           sqrt((px - x1 - t * dx) ^ 2 + (py - y1 - t * dy) ^ 2) AS gap
    FROM positions JOIN measured ON px BETWEEN xmin - 201 AND xmax + 201 AND py BETWEEN ymin - 201 AND ymax + 201
)
SELECT DISTINCT ON (request_id) request_id, id AS edge_id, if(least_gap < 0.000001, 0, least_gap) AS distance,
       x1 + t * dx AS snap_x, y1 + t * dy AS snap_y, (passed + t * length) / whole AS fraction
FROM (SELECT *, min(gap) OVER (PARTITION BY request_id) AS least_gap FROM near)
WHERE gap <= least_gap + 0.000001 AND least_gap <= 200
ORDER BY id, pos
