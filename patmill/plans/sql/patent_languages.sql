WITH {{numbered}}
SELECT label, summary_source, CAST(entry_no AS INTEGER) AS entry_no, language_code, language FROM known_langs
