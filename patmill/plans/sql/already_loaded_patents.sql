WITH r AS (
    SELECT DISTINCT file_idx, family_pos, patent_pos, pn || ' ' || kind_code AS patent_number FROM patent_records
)
SELECT r.file_idx, r.family_pos, r.patent_pos, r.patent_number, min(l.label) AS label
FROM r JOIN loaded_patents l ON l.patent_number = r.patent_number
GROUP BY ALL
