WITH f AS (SELECT file_idx, min(exported_at) AS exported_at FROM patent_records GROUP BY file_idx),
s AS (
    SELECT file_idx, exported_at,
           max(exported_at) OVER (ORDER BY file_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM f
)
SELECT file_idx, CAST(exported_at AS TIMESTAMP) AS exported_at,
       CAST(epoch(latest) - epoch(exported_at) AS BIGINT) AS lag_seconds
FROM s WHERE exported_at < latest
