WITH {{numbered}}
SELECT label, 'party' AS kind, author_type AS grp, CAST(entry_no AS INTEGER) AS entry_no FROM parties
UNION ALL
SELECT label, 'language' AS kind, summary_source AS grp, CAST(entry_no AS INTEGER) AS entry_no FROM known_langs
