positions AS (
    SELECT DISTINCT request_id, device_x AS px, device_y AS py
    FROM route_requests
    WHERE isfinite(device_x) AND isfinite(device_y)
)
