WITH
-- include changed_lines,
-- include junctions,
-- include pieces
SELECT id AS osm_id, seg_no,
       CASE WHEN a.piece IS NULL THEN 'added' WHEN b.piece IS NULL THEN 'removed' ELSE 'altered' END AS op,
       a.length AS old_length, b.length AS new_length, id IN (SELECT osm_id FROM last_changes) AS logged
FROM (FROM pieces WHERE state = 'before') a FULL JOIN (FROM pieces WHERE state = 'after') b USING (id, seg_no)
WHERE a.piece IS DISTINCT FROM b.piece
   OR a.tags['highway'] IS DISTINCT FROM b.tags['highway'] OR a.tags['name'] IS DISTINCT FROM b.tags['name']
