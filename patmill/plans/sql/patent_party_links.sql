WITH {{numbered}}
SELECT label, CAST(author_id AS BIGINT) AS author_id, author_type, CAST(entry_no AS INTEGER) AS entry_no FROM parties
