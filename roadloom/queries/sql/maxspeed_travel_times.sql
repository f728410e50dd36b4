WITH
-- include road_lines,
-- include ground_lengths,
limits AS (
    SELECT id, tags['highway'] AS highway,
           CASE WHEN regexp_full_match(tags['maxspeed'], '[0-9]{1,3}( mph)?')
                THEN nullif(split_part(tags['maxspeed'], ' ', 1)::DOUBLE, 0)
                     * if(tags['maxspeed'] LIKE '% mph', 1.609344, 1) END AS posted
    FROM lines
),
car AS (SELECT highway, speed_kmh AS usual FROM speed_profiles WHERE profile = 'car' AND isfinite(usual) AND usual > 0)
SELECT id AS osm_id, CASE WHEN posted > 0 THEN 'tag' WHEN usual > 0 THEN 'class' ELSE 'none' END AS basis,
       coalesce(posted, usual) AS speed_kmh, ground_m, 3.6 * ground_m / speed_kmh AS drive_s
FROM limits JOIN ground USING (id) LEFT JOIN car USING (highway)
