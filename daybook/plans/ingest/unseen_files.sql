WITH files AS (SELECT * EXCLUDE (body), file_updated::DATE AS file_date FROM landed_files),
listing AS (SELECT * FROM files QUALIFY file_id = max(file_id) OVER (PARTITION BY filename)),
marked AS (
    SELECT filename, account_id, feed, file_size, file_date,
        row_number() OVER (PARTITION BY account_id, feed ORDER BY file_date DESC, filename) = 1
            AS is_newest
    FROM listing
),
manifest AS (SELECT * FROM files WHERE file_updated < '2024-12-15 03:30:00')
SELECT * FROM marked ANTI JOIN manifest USING (filename, file_date)
