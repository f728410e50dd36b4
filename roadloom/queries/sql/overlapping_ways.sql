WITH
-- include road_lines,
stretches AS (SELECT DISTINCT id, list_sort([[x1, y1], [x2, y2]]) AS ends, length FROM segments),
pairs AS (
    SELECT a.id AS osm_id_a, b.id AS osm_id_b, count(*) AS n_segments, sum(a.length) AS shared_length
    FROM stretches a JOIN stretches b ON a.ends = b.ends AND a.id < b.id
    GROUP BY ALL
)
SELECT pairs.*, a.line = b.line OR a.line = list_reverse(b.line) AS same_line
FROM pairs JOIN lines a ON a.id = osm_id_a JOIN lines b ON b.id = osm_id_b
