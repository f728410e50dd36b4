neighbours AS (
    SELECT a.id AS osm_id, b.id AS neighbour_id, b.logged AS neighbour_changed
    FROM (FROM lines WHERE state = 'after' AND logged) a
    JOIN (FROM lines WHERE state = 'after') b
      ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
)
