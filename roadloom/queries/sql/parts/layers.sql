layers AS (
    SELECT 'car_roads' AS target_table, tags['highway'] AS matched_value, * FROM raw_ways
    WHERE matched_value IN ('motorway', 'motorway_link', 'trunk', 'primary', 'secondary', 'tertiary',
                            'unclassified', 'residential')
    UNION ALL SELECT 'railways', tags['railway'], * FROM raw_ways WHERE tags['railway'] IN ('rail', 'tram')
    UNION ALL SELECT 'waterways', tags['waterway'], * FROM raw_ways WHERE map_contains(tags, 'waterway')
)
