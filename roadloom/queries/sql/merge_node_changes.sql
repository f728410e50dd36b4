WITH
-- include merged_nodes
SELECT * EXCLUDE (deleted) FROM nodes
