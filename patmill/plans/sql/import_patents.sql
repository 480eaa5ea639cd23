WITH {{numbered}}
SELECT label, patent_number AS publication_number FROM numbered
