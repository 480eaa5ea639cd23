SELECT DISTINCT file_idx, family_pos, patent_pos, pn FROM patent_records
WHERE assignees IS NOT NULL AND inventors IS NOT NULL AND len(assignees) = 0 AND len(inventors) = 0
