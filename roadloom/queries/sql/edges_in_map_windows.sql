WITH
-- include edge_lines,
-- include positions
SELECT request_id, edge_id, osm_id,
       px - 100 <= xmin AND xmax <= px + 100 AND py - 100 <= ymin AND ymax <= py + 100 AS inside
FROM positions JOIN lines ON xmin <= px + 100 AND px - 100 <= xmax AND ymin <= py + 100 AND py - 100 <= ymax
