WITH
-- include way_states,
dated AS (
    SELECT *, row_number() OVER (ORDER BY osm_id, seq) AS id, make_timestamp(epoch_us(committed_at))::DATE AS day
    FROM states
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date FROM dated),
current AS (
    SELECT report_date, osm_id, last(id ORDER BY seq NULLS FIRST) AS id
    FROM days JOIN dated ON coalesce(day, report_date) <= report_date
    GROUP BY ALL
),
drawn AS (SELECT 'any' AS state, id, geometry, tags FROM dated),
-- include lines
SELECT report_date, tags['highway'] AS highway, count(*) AS n_ways, sum(length) AS total_length
FROM current JOIN lines USING (id)
GROUP BY ALL
