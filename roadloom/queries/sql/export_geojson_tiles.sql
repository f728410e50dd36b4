WITH
-- include edge_lines
SELECT edge_id,
       least(greatest(floor((line[1].x + half) / (half / 512)), 0), 1023)::INT AS tile_x,
       least(greatest(floor((half - line[1].y) / (half / 512)), 0), 1023)::INT AS tile_y,
       len(line)::INT AS n_points,
       degrees(line[1].x / 6378137) AS start_lon, degrees(atan(sinh(line[1].y / 6378137))) AS start_lat,
       degrees(line[-1].x / 6378137) AS end_lon, degrees(atan(sinh(line[-1].y / 6378137))) AS end_lat,
       highway, name
FROM (SELECT *, 20037508.342789244e0 AS half FROM lines)
