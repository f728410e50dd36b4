drawn AS (SELECT 'stored' AS state, edge_id AS id, * FROM network_edges),
-- include lines
