WITH chained AS (
    SELECT seq, osm_id, old_geometry, lag(seq) OVER way AS prev_seq,
           if(lag(seq) OVER way IS NULL, geometry, lag(new_geometry) OVER way) AS expected,
           min(seq) OVER (PARTITION BY osm_id) AS first_seq, max(seq) OVER (PARTITION BY osm_id) AS last_seq
    FROM way_change_log LEFT JOIN road_ways USING (osm_id)
    WINDOW way AS (PARTITION BY osm_id ORDER BY seq)
)
SELECT seq, osm_id,
       CASE WHEN expected IS NULL THEN 'unknown_way' WHEN old_geometry IS NULL THEN 'double_insert'
            ELSE 'mismatch' END AS problem,
       prev_seq, first_seq, last_seq
FROM chained
WHERE old_geometry IS DISTINCT FROM expected
