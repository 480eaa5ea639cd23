WITH {{numbered}}
SELECT CAST(author_id AS BIGINT) AS author_id, author_name, label, author_type, CAST(entry_no AS INTEGER) AS entry_no
FROM parties
