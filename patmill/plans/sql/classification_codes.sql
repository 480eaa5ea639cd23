WITH {{numbered}}
SELECT label, code_type, CAST(position AS INTEGER) AS position, code FROM code_items
