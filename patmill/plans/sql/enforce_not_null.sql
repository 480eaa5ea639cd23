WITH {{numbered}}
SELECT label, concat_ws(',',
    CASE WHEN journal_id IS NULL THEN 'journal_id' END,
    CASE WHEN patent_number IS NULL THEN 'patent_number' END,
    CASE WHEN pub_date IS NULL THEN 'date_published' END) AS missing
FROM numbered
WHERE journal_id IS NULL OR patent_number IS NULL OR pub_date IS NULL
