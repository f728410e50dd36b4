WITH last_changes AS (FROM way_change_log QUALIFY seq = max(seq) OVER (PARTITION BY osm_id)),
keyed AS (
    SELECT osm_id, tags, new_tags, unnest(list_distinct(list_concat(map_keys(tags), map_keys(new_tags)))) AS tag_key
    FROM road_ways JOIN last_changes USING (osm_id)
    WHERE new_geometry IS NOT NULL
)
SELECT osm_id, tag_key,
       CASE WHEN tags[tag_key] IS NULL THEN 'added' WHEN new_tags[tag_key] IS NULL THEN 'removed'
            ELSE 'altered' END AS op,
       tags[tag_key] AS old_value, new_tags[tag_key] AS new_value
FROM keyed
WHERE old_value IS DISTINCT FROM new_value
