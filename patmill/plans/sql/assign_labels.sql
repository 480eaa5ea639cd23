WITH {{numbered}}
SELECT label, label AS accession_number, file_idx, family_pos, patent_pos, CAST(copy_no AS INTEGER) AS copy_no
FROM numbered
