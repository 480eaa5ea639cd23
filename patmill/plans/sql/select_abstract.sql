WITH {{validated}}
SELECT DISTINCT file_idx, family_pos, patent_pos, abstract, abstract_outcome AS outcome
FROM v WHERE NOT abstracts_malformed
