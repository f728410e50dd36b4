WITH states AS (
    SELECT DISTINCT ON (seq) seq, osm_id,
           {line: geometry, tags: if(geometry IS NULL, NULL, list_sort(map_entries(tags)))} AS state
    FROM way_mutations
),
marked AS (
    SELECT *, row_number() OVER way > 2 AND state IS NOT DISTINCT FROM lag(state, 2) OVER way
              AND state IS DISTINCT FROM lag(state) OVER way AS reverts
    FROM states
    WINDOW way AS (PARTITION BY osm_id ORDER BY seq)
)
SELECT osm_id, count(*) AS n_mutations, count(*) FILTER (reverts) AS n_reverts,
       max(seq) FILTER (reverts) AS last_revert_seq
FROM marked
GROUP BY osm_id
HAVING n_reverts > 0
