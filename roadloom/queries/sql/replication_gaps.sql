SELECT feed, seq + 1 AS first_missing, lead(seq) OVER files - 1 AS last_missing,
       lead(seq) OVER files - seq - 1 AS n_missing,
       published_at AS published_before, lead(published_at) OVER files AS published_after
FROM (SELECT DISTINCT feed, seq, published_at FROM change_files)
WINDOW files AS (PARTITION BY feed ORDER BY seq)
QUALIFY n_missing > 0
