-- Clean lines, their points and their segments, from drawn(state, id, geometry, ...).
lines AS (
    SELECT *, list_sum([sqrt((line[i + 1].x - line[i].x) ^ 2 + (line[i + 1].y - line[i].y) ^ 2)
                        FOR i IN range(1, len(line))]) AS length,
           list_min([p.x FOR p IN line]) AS xmin, list_min([p.y FOR p IN line]) AS ymin,
           list_max([p.x FOR p IN line]) AS xmax, list_max([p.y FOR p IN line]) AS ymax
    FROM (
        SELECT * EXCLUDE (geometry), list_filter(geometry, lambda p, i: i = 1 OR p != geometry[i - 1]) AS line
        FROM drawn
        WHERE len([p FOR p IN geometry IF isfinite(p.x) AND isfinite(p.y)]) = len(geometry)
    )
    WHERE len(line) > 1
),
points AS (
    SELECT state, id, pos::INT AS pos, p.x, p.y, pos IN (0, n - 1) AS is_end, p != a AND p != b AS is_interior
    FROM (
        SELECT state, id, len(line) AS n, line[1] AS a, line[-1] AS b, unnest(line) AS p,
               unnest(range(len(line))) AS pos
        FROM lines
    )
),
segments AS (
    SELECT a.state, a.id, a.pos, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, x2 - x1 AS dx, y2 - y1 AS dy,
           least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax,
           sqrt(dx * dx + dy * dy) AS length
    FROM points a JOIN points b ON a.state = b.state AND a.id = b.id AND a.pos + 1 = b.pos
)
