WITH {{numbered}}
SELECT label AS "Label", patent_number AS "PublicationNumber" FROM numbered
