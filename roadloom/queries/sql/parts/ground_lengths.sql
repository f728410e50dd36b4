ground AS (
    SELECT id, sum(2 * 6378137 * asin(sqrt(least(1,
               sin((lat2 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat2) * sin(dx / 6378137 / 2) ^ 2)))) AS ground_m
    FROM (SELECT *, atan(sinh(y1 / 6378137)) AS lat1, atan(sinh(y2 / 6378137)) AS lat2 FROM segments)
    GROUP BY id
)
