WITH
-- include edge_lines,
-- include ground_lengths
SELECT edge_id, ground_m, length / nullif(ground_m, 0) AS stretch,
       if(isfinite(cost) AND cost >= 0, cost / stretch, NULL) AS new_cost
FROM lines JOIN ground USING (id)
