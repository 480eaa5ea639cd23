WITH {{numbered}}
SELECT label, summary_source, CAST(position AS INTEGER) AS position, lang FROM unknown_langs
