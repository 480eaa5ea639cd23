WITH {{validated}}
SELECT DISTINCT file_idx, family_pos, patent_pos, journal_id, used_default FROM v
