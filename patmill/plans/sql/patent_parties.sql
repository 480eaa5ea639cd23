WITH {{numbered}}
SELECT label, author_type, CAST(entry_no AS INTEGER) AS entry_no, author_name, address FROM parties
