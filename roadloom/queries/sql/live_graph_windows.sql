WITH
-- include changed_lines,
-- include junctions,
-- include pieces,
windows AS (
    SELECT osm_id AS window_id, min(p.x) - 50 AS west, min(p.y) - 50 AS south, max(p.x) + 50 AS east,
           max(p.y) + 50 AS north
    FROM (SELECT osm_id, unnest(list_concat(old_geometry, new_geometry)) AS p FROM way_change_log)
    WHERE isfinite(p.x) AND isfinite(p.y)
    GROUP BY osm_id
),
boxes AS (
    SELECT id AS osm_id, seg_no, list_min([p.x FOR p IN piece]) AS xmin, list_min([p.y FOR p IN piece]) AS ymin,
           list_max([p.x FOR p IN piece]) AS xmax, list_max([p.y FOR p IN piece]) AS ymax,
           if(tags IS NULL, NULL, length) AS cost, tags['highway'] AS highway
    FROM pieces
    WHERE state = 'after'
)
SELECT window_id, boxes.*
FROM windows JOIN boxes ON xmin <= east AND west <= xmax AND ymin <= north AND south <= ymax
