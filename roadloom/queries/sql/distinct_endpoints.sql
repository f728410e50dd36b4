WITH
-- include road_lines
SELECT DISTINCT x, y FROM points WHERE is_end
