-- The junctions of each state, and every passage of a line through a junction of any state.
junctions AS (SELECT state, x, y FROM points GROUP BY ALL HAVING bool_or(is_end) OR count(DISTINCT id) > 1),
passages AS (
    SELECT p.state, j.state AS junction_state, id, pos, x, y, 0.0::DOUBLE AS from_start, true AS listed, is_end
    FROM points p JOIN junctions j USING (x, y)
    UNION ALL
    SELECT s.state, j.state, id, pos, x, y, sqrt((x - x1) ^ 2 + (y - y1) ^ 2), false, false
    FROM segments s JOIN junctions j ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
    WHERE dx * (y - y1) = dy * (x - x1) AND (x != x1 OR y != y1) AND (x != x2 OR y != y2)
)
