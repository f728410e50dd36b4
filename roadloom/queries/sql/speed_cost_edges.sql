WITH
-- include edge_lines
SELECT profile, edge_id, speed_kmh, s.highway IS DISTINCT FROM e.highway AS used_default, length / speed_kmh AS cost
FROM lines e JOIN speed_profiles s ON s.highway IN (e.highway, 'road')
QUALIFY row_number() OVER (PARTITION BY profile, edge_id ORDER BY used_default) = 1
    AND isfinite(speed_kmh) AND speed_kmh > 0
