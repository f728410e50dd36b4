WITH
-- include net_changes
SELECT osm_id, op AS net_op, n_rows, first_seq, last_seq, old_points, old_length, new_points, new_length,
       new_tags['highway'] AS new_highway, new_tags['name'] AS new_name
FROM sized
