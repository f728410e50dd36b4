-- Each line cut at the junctions of its own state.
cuts AS (
    SELECT state, id, (row_number() OVER way - 1)::INT AS seg_no, pos, {x: x, y: y} AS source,
           lead({x: x, y: y}) OVER way AS target, lead(pos + 1 - listed::INT) OVER way AS upto
    FROM passages
    WHERE state = junction_state
    WINDOW way AS (PARTITION BY state, id ORDER BY pos, from_start)
),
pieces AS (
    SELECT *, list_sum([sqrt((piece[i + 1].x - piece[i].x) ^ 2 + (piece[i + 1].y - piece[i].y) ^ 2)
                        FOR i IN range(1, len(piece))]) AS length
    FROM (
        SELECT state, id, seg_no, source, target, tags, [source] || line[pos + 2 : upto] || [target] AS piece
        FROM cuts JOIN lines USING (state, id)
        WHERE target IS NOT NULL
    )
)
