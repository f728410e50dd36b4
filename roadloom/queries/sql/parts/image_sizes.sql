-- The points and lengths of the lines in images(old_geometry, new_geometry, ...), as stored.
sized AS (
    SELECT *, CASE WHEN a IS NULL AND b IS NULL THEN 'none' WHEN a IS NULL THEN 'insert'
                   WHEN b IS NULL THEN 'delete' ELSE 'update' END AS op,
           len(a)::INT AS old_points, len(b)::INT AS new_points,
           CASE WHEN len([p FOR p IN a IF isfinite(p.x) AND isfinite(p.y)]) = len(a) THEN coalesce(list_sum(
               [try(sqrt((a[i + 1].x - a[i].x) ^ 2 + (a[i + 1].y - a[i].y) ^ 2)) FOR i IN range(1, len(a))]), 0)
           END AS old_length,
           CASE WHEN len([p FOR p IN b IF isfinite(p.x) AND isfinite(p.y)]) = len(b) THEN coalesce(list_sum(
               [try(sqrt((b[i + 1].x - b[i].x) ^ 2 + (b[i + 1].y - b[i].y) ^ 2)) FOR i IN range(1, len(b))]), 0)
           END AS new_length
    FROM (SELECT *, old_geometry AS a, new_geometry AS b FROM images)
)
