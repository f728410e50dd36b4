WITH
-- include way_states,
effective AS (
    FROM (SELECT *, list_sort(map_entries(tags)) AS pairs FROM states)
    WINDOW way AS (PARTITION BY osm_id ORDER BY seq NULLS FIRST)
    QUALIFY geometry IS DISTINCT FROM lag(geometry) OVER way OR pairs IS DISTINCT FROM lag(pairs) OVER way
)
SELECT osm_id, count(geometry) OVER way AS version_no, committed_at AS valid_from,
       lead(committed_at) OVER way AS valid_to, len(geometry)::INT AS n_points,
       tags['highway'] AS highway, tags['name'] AS name
FROM effective
WINDOW way AS (PARTITION BY osm_id ORDER BY seq NULLS FIRST)
QUALIFY geometry IS NOT NULL
