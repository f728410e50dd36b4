WITH
-- include positions,
nearest AS (
    SELECT DISTINCT ON (request_id) request_id, vertex_id, sqrt((x - px) ^ 2 + (y - py) ^ 2) AS distance
    FROM positions JOIN network_vertices ON x BETWEEN px - 1000 AND px + 1000 AND y BETWEEN py - 1000 AND py + 1000
    WHERE distance <= 1000
    ORDER BY distance, vertex_id
)
FROM (SELECT DISTINCT request_id FROM route_requests) LEFT JOIN nearest USING (request_id)
