SELECT DISTINCT file_idx, family_pos, patent_pos, pn || ' ' || kind_code AS patent_number FROM patent_records
