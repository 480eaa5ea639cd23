WITH d AS (
    SELECT DISTINCT pn, file_idx, family_pos, patent_pos, exported_at FROM patent_records
    WHERE pn IS NOT NULL AND pn <> ''
)
SELECT pn,
       arg_max(file_idx, (exported_at, file_idx, family_pos, patent_pos)) AS file_idx,
       arg_max(family_pos, (exported_at, file_idx, family_pos, patent_pos)) AS family_pos,
       arg_max(patent_pos, (exported_at, file_idx, family_pos, patent_pos)) AS patent_pos,
       CAST(max(exported_at) AS TIMESTAMP) AS exported_at,
       count(*) AS versions
FROM d GROUP BY pn
