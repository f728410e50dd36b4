SELECT kind, element_id, version, action, seq, lon_e7, lat_e7, len(refs)::INT AS n_refs,
       count(*) OVER element AS n_versions
FROM (SELECT DISTINCT ON (kind, element_id, version) * FROM element_changes)
WINDOW element AS (PARTITION BY kind, element_id)
QUALIFY version = max(version) OVER element
