SELECT file_idx, family_pos, patent_pos, count(*) AS copies FROM patent_records GROUP BY ALL
