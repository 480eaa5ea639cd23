WITH {{validated}}
SELECT DISTINCT file_idx, family_pos, patent_pos, reason, coalesce(reason <> 'NO_ABSTRACT', true) AS logged
FROM v
