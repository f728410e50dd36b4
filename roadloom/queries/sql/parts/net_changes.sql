images AS (
    SELECT osm_id, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq,
           first(old_geometry ORDER BY seq) AS old_geometry,
           last(new_geometry ORDER BY seq) AS new_geometry, last(new_tags ORDER BY seq) AS new_tags
    FROM way_change_log
    GROUP BY osm_id
),
-- include image_sizes
