SELECT to_timestamp((floor(epoch_us(requested_at) / 21600e6) - back) * 21600) AS window_start,
       floor(x / 5000)::BIGINT AS cell_x, floor(y / 5000)::BIGINT AS cell_y,
       count(*) AS n_requests, count(*) FILTER (profile = 'car') AS n_car
FROM (SELECT *, unnest(range(4)) AS back FROM (SELECT DISTINCT ON (request_id) * FROM route_requests))
JOIN network_vertices ON vertex_id = source_vertex_id
WHERE isfinite(x) AND isfinite(y)
GROUP BY ALL
