WITH
-- include changed_lines,
-- include junctions,
-- include pieces,
edges AS (
    SELECT profile, id, seg_no, source, target, speed_kmh, if(tags IS NULL, NULL, length / speed_kmh) AS cost
    FROM pieces JOIN speed_profiles ON highway IN (tags['highway'], 'road')
    WHERE state = 'after'
    QUALIFY row_number() OVER (PARTITION BY profile, id, seg_no ORDER BY highway IS DISTINCT FROM tags['highway']) = 1
        AND isfinite(speed_kmh) AND speed_kmh > 0
)
SELECT id AS osm_id, seg_no,
       CASE WHEN a.profile IS NULL THEN 'added' WHEN b.profile IS NULL THEN 'removed' ELSE 'kept' END AS op,
       coalesce(a.source, b.source).x AS source_x, coalesce(a.source, b.source).y AS source_y,
       coalesce(a.target, b.target).x AS target_x, coalesce(a.target, b.target).y AS target_y,
       a.speed_kmh AS old_speed_kmh, a.cost AS old_cost, b.speed_kmh AS new_speed_kmh, b.cost AS new_cost
FROM (FROM edges WHERE profile = 'car') a FULL JOIN (FROM edges WHERE profile = 'bike') b USING (id, seg_no)
