WITH {{validated}}
SELECT DISTINCT file_idx, family_pos, patent_pos, english_title, foreign_title, title_outcome AS outcome
FROM v WHERE NOT titles_malformed
