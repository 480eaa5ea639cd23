SELECT label, CASE WHEN publication_id = 1179 THEN 6660 ELSE publication_id END AS publication_id
FROM loaded_patents
