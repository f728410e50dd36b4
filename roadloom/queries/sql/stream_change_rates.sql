SELECT to_timestamp(floor(epoch_us(edited_at) / 3600e6) * 3600) AS hour_start, kind, action,
       count(*) AS n_changes, count(*) FILTER (lag_s > 3600) AS n_late, max(lag_s) AS max_lag_s
FROM (
    SELECT DISTINCT ON (kind, element_id, version) *,
           floor((epoch_us(published_at) - epoch_us(edited_at)) / 1e6)::BIGINT AS lag_s
    FROM element_changes
)
GROUP BY ALL
